-- uses: model_records, stg_models, ingest_models, author_tiers
WITH records AS (
    SELECT model_id, author, pipeline_tag, downloads_count, updated_at, ingested_at, source_file, raw_data
    FROM model_records
    UNION ALL
    SELECT model_id, author, pipeline_tag, coalesce(downloads, 0), last_modified, TIMESTAMP '2025-03-09 07:00:00',
        'bronze/models/year=2025/month=03/day=09/models_20250309_060000.json', json_object('id', id)::VARCHAR
    FROM catalog_models
    WHERE id IN (SELECT id FROM ingest_models) AND model_id IS NOT NULL
), staged AS (
    FROM records
    QUALIFY downloads_count >= 100 AND row_number() OVER (
        PARTITION BY model_id ORDER BY ingested_at DESC NULLS FIRST, source_file DESC, raw_data DESC
    ) = 1
), fact AS (
    SELECT model_id, 1 AS run_no, author, pipeline_tag, downloads_count, ingested_at FROM stg_models
    UNION ALL
    SELECT model_id, 2, author, pipeline_tag, downloads_count, ingested_at FROM staged
    WHERE ingested_at > (SELECT max(ingested_at) FROM stg_models)
), authors AS (
    SELECT author, author_tier
    FROM (SELECT author, sum(downloads_count) AS total FROM staged GROUP BY author)
    JOIN author_tiers ON total BETWEEN lowest AND highest
), tasks AS (
    SELECT DISTINCT pipeline_tag, coalesce(display_name, pipeline_tag) AS task_display_name
    FROM staged LEFT JOIN task_categories USING (pipeline_tag)
), versions AS (
    SELECT model_id, if(staged.updated_at > stg_models.updated_at, 2, 1)::BIGINT AS version_count
    FROM stg_models FULL JOIN staged USING (model_id)
)
SELECT model_id, run_no, md5(model_id || '-' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%g')) AS activity_id,
    downloads_count, ingested_at, author_tier, task_display_name, version_count
FROM fact LEFT JOIN authors USING (author) LEFT JOIN tasks USING (pipeline_tag) JOIN versions USING (model_id)
