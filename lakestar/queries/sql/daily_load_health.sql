-- uses: typed_documents
WITH loads AS (
    SELECT *, ingested_at::DATE AS load_date FROM typed_documents WHERE feed <> 'landing' AND ingested_at IS NOT NULL
), days AS (
    SELECT feed, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads
    GROUP BY feed
), totals AS (
    SELECT feed, load_date, count(ingested_at) AS row_count, count(DISTINCT source_file) AS file_count,
        count(*) FILTER (ingested_at > fetched_at + INTERVAL 24 HOUR) AS late_rows,
        max(max(ingested_at)) OVER (PARTITION BY feed ORDER BY load_date) AS newest_load
    FROM days LEFT JOIN loads USING (feed, load_date)
    GROUP BY feed, load_date
)
SELECT *, CASE WHEN newest_load < load_date - 1 THEN 'error' WHEN newest_load < load_date THEN 'warn' ELSE 'pass' END AS status
FROM totals
