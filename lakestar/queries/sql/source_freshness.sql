SELECT *, epoch(TIMESTAMP '2025-03-01' - newest_load) / 3600 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT 'raw_models' AS source_table, max(ingested_at) AS newest_load FROM raw_models
    UNION ALL SELECT 'raw_datasets', max(ingested_at) FROM raw_datasets
)
