-- The fact rows that each monthly run derives, before the watermark is applied.
-- uses: models_by_run
SELECT md5(model_id || '-' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%g')) AS activity_id,
    md5(model_id) AS model_key, md5(author) AS author_key, md5(pipeline_tag) AS task_key,
    CASE WHEN ingested_at::DATE BETWEEN DATE '2020-01-01' AND run_date THEN strftime(ingested_at, '%Y%m%d')::INT END
        AS activity_date_key,
    model_id, author, pipeline_tag, library_name, popularity_tier, downloads_count, likes_count,
    likes_per_1k_downloads, model_age_days, ingested_at::DATE AS activity_date, ingested_at,
    run_no, domain_group, author_type
FROM models_by_run
