-- uses: daily_records
SELECT model_id, activity_date, md5(model_id || '-' || activity_date) AS activity_id, md5(model_id) AS model_key,
    md5(author) AS author_key, md5(pipeline_tag) AS task_key, strftime(activity_date, '%Y%m%d')::INT AS activity_date_key,
    author, pipeline_tag, library_name, domain_group, popularity_tier, downloads_count, likes_count,
    likes_per_1k_downloads, (activity_date - created_at::DATE)::INT AS model_age_days, ingested_at
FROM daily_records
WHERE downloads_count >= 100
