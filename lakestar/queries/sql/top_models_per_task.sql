-- uses: monthly_models
SELECT year_month, pipeline_tag,
    row_number() OVER (PARTITION BY year_month, pipeline_tag ORDER BY downloads_count DESC, model_id)::INT AS list_position,
    model_id, author, downloads_count,
    downloads_count / sum(downloads_count) OVER (PARTITION BY year_month, pipeline_tag) AS task_share
FROM monthly_models
WHERE pipeline_tag IS NOT NULL
QUALIFY list_position <= 10
