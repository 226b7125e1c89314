-- uses: stg_models, stg_datasets
WITH columns_of AS (
    SELECT 'stg_models' AS table_name,
        unnest(['model_id', 'model_name', 'author', 'pipeline_tag', 'library_name', 'downloads_count', 'likes_count',
            'created_at', 'updated_at']) AS column_name
    UNION ALL SELECT 'stg_datasets',
        unnest(['dataset_id', 'author', 'paper_id', 'downloads_count', 'likes_count', 'created_at', 'updated_at'])
), rows_of AS (
    SELECT 'stg_models' AS table_name, to_json(stg_models) AS whole_row FROM stg_models
    UNION ALL SELECT 'stg_datasets', to_json(stg_datasets) FROM stg_datasets
), cells AS (
    SELECT table_name, column_name, whole_row ->> column_name AS cell, count(whole_row) AS copies
    FROM columns_of LEFT JOIN rows_of USING (table_name)
    GROUP BY ALL
)
SELECT table_name, column_name, sum(copies)::BIGINT AS row_count, sum(if(cell IS NULL, copies, 0))::BIGINT AS null_count,
    count(cell) AS distinct_count, count(cell) FILTER (copies > 1) AS repeated_values
FROM cells
GROUP BY ALL
