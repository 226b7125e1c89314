-- uses: int_models_tagged
SELECT md5(pipeline_tag) AS task_key, pipeline_tag, coalesce(display_name, pipeline_tag) AS task_display_name,
    domain_group, coalesce(description, 'No description') AS task_description,
    count(*) AS model_count, sum(downloads_count)::BIGINT AS total_downloads,
    ((2 * sum(downloads_count) + count(*)) // (2 * count(*)))::DOUBLE AS avg_downloads,
    sum(likes_count)::BIGINT AS total_likes
FROM int_models_tagged LEFT JOIN task_categories USING (pipeline_tag)
WHERE pipeline_tag IS NOT NULL
GROUP BY ALL
