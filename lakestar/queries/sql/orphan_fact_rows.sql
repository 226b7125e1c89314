-- uses: fact_incremental, dim_models, dim_authors, dim_tasks, dim_date
WITH used AS (
    SELECT activity_id, unnest(['model', 'author', 'task', 'date']) AS dimension_name, model_id,
        unnest([model_key, author_key, task_key, activity_date_key::VARCHAR]) AS missing_key
    FROM fact_incremental
), known(dimension_name, missing_key) AS (
    SELECT 'model', model_key FROM dim_models
    UNION ALL SELECT 'author', author_key FROM dim_authors
    UNION ALL SELECT 'task', task_key FROM dim_tasks
    UNION ALL SELECT 'date', date_key::VARCHAR FROM dim_date
)
SELECT *, 'Missing ' || dimension_name || ' dimension key' AS failure_reason
FROM used ANTI JOIN known USING (dimension_name, missing_key)
WHERE missing_key IS NOT NULL
