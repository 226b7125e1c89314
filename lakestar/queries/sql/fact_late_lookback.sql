-- uses: model_records, monthly_runs
WITH candidates AS (
    SELECT run_no, model_id, fetched_at, downloads_count, likes_count, ingested_at
    FROM model_records JOIN monthly_runs ON run_no = 3 OR ingested_at < run_date
    WHERE fetched_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_no, model_id, fetched_at ORDER BY recency) = 1 AND downloads_count >= 100
), after_one AS (
    FROM candidates WHERE run_no = 1
), after_two AS (
    FROM after_one
    UNION ALL FROM candidates
    WHERE run_no = 2 AND coalesce(fetched_at > (SELECT max(fetched_at) - INTERVAL 72 HOUR FROM after_one), true)
), after_three AS (
    FROM after_two
    UNION ALL FROM candidates
    WHERE run_no = 3 AND coalesce(fetched_at > (SELECT max(fetched_at) - INTERVAL 72 HOUR FROM after_two), true)
)
SELECT * EXCLUDE (run_no), min(run_no) OVER (PARTITION BY model_id, fetched_at) AS first_run
FROM after_three
QUALIFY run_no = max(run_no) OVER (PARTITION BY model_id, fetched_at)
