-- The fact rows that pass the watermark of their run.
-- uses: activity_by_run
WITH after_one AS (
    FROM activity_by_run WHERE run_no = 1
), after_two AS (
    FROM after_one
    UNION ALL FROM activity_by_run WHERE run_no = 2 AND ingested_at > (SELECT max(ingested_at) FROM after_one)
)
FROM after_two
UNION ALL FROM activity_by_run WHERE run_no = 3 AND ingested_at > (SELECT max(ingested_at) FROM after_two)
