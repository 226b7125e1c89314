-- uses: model_records
SELECT window_start, domain_group, count(DISTINCT (model_id, fetched_at)) AS observation_count,
    max(downloads_count) AS max_downloads
FROM (SELECT *, (fetched_at::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start FROM model_records)
WHERE ingested_at <= fetched_at + INTERVAL 72 HOUR
GROUP BY ALL
