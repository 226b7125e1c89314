SELECT id, model_id, author, downloads, tags, description, last_modified, config.model_type AS model_type,
    TIMESTAMP '2025-03-09 06:00:00' AS fetched_at, 'catalog_api_models' AS source_label,
    'bronze/models/year=2025/month=03/day=09' AS folder
FROM catalog_models
ORDER BY downloads DESC NULLS LAST, id
LIMIT 1000
