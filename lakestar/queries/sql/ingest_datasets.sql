SELECT id, author, downloads, likes, tags, paperswithcode_id, created_at,
    TIMESTAMP '2025-03-09 06:00:00' AS fetched_at, 'catalog_api_datasets' AS source_label,
    'bronze/datasets/year=2025/month=03/day=09' AS folder
FROM catalog_datasets
ORDER BY downloads DESC NULLS LAST, id
LIMIT 500
