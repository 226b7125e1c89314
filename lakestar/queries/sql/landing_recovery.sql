SELECT 'models' AS feed, id, author, downloads, tags, TIMESTAMP '2025-03-09 06:00:00' AS fetched_at, 2 AS load_no
FROM catalog_models
UNION ALL
SELECT 'datasets', id, author, downloads, tags, TIMESTAMP '2025-03-09 06:00:00', 3
FROM catalog_datasets
