-- uses: models_by_run
SELECT model_id, model_name, author, pipeline_tag, library_name, downloads_count, likes_count, tags_raw, created_at,
    updated_at, ingested_at, source_file, run_date::TIMESTAMP AS loaded_at, 'stg_models' AS model_name_audit,
    domain_group, popularity_tier, author_type, model_age_days, likes_per_1k_downloads
FROM models_by_run
WHERE run_no = 3
