-- uses: int_models_tagged, author_tiers
WITH models AS (
    SELECT *, count(pipeline_tag) OVER (PARTITION BY author, pipeline_tag) AS task_uses,
        count(library_name) OVER (PARTITION BY author, library_name) AS library_uses
    FROM int_models_tagged
    WHERE author IS NOT NULL
), authors AS (
    SELECT md5(author) AS author_key, author AS author_name, author_type, count(*) AS total_models,
        sum(downloads_count)::BIGINT AS total_downloads, sum(likes_count)::BIGINT AS total_likes,
        ((2 * sum(downloads_count) + count(*)) // (2 * count(*)))::DOUBLE AS avg_downloads_per_model,
        max(downloads_count) AS max_model_downloads,
        min(created_at) AS first_model_date, max(updated_at) AS last_activity_date,
        coalesce(first(pipeline_tag ORDER BY task_uses DESC, pipeline_tag), 'Unknown') AS primary_task,
        coalesce(first(library_name ORDER BY library_uses DESC, library_name), 'Unknown') AS primary_library
    FROM models
    GROUP BY ALL
)
SELECT authors.*, author_tier FROM authors JOIN author_tiers ON total_downloads BETWEEN lowest AND highest
