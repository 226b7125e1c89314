-- uses: fact_incremental, dim_models, dim_authors, dim_date, orphan_fact_rows
WITH keys(table_name, column_name, all_values) AS (
    SELECT 'fact_model_activity', 'activity_id', list(activity_id) FROM fact_incremental
    UNION ALL SELECT 'dim_models', 'model_key', list(model_key) FROM dim_models
    UNION ALL SELECT 'dim_models', 'model_id', list(model_id) FROM dim_models
    UNION ALL SELECT 'dim_authors', 'author_key', list(author_key) FROM dim_authors
    UNION ALL SELECT 'dim_date', 'date_key', list(date_key::VARCHAR) FROM dim_date
), checks(table_name, check_name, column_name, found) AS (
    SELECT table_name, 'not_null', column_name, len(all_values) - list_count(all_values) FROM keys
    UNION ALL SELECT table_name, 'unique', column_name,
        len(list_filter(map_values(list_histogram(all_values)), lambda copies: copies > 1)) FROM keys
    UNION ALL SELECT 'fact_model_activity', 'not_null', 'downloads_count', count(*) - count(downloads_count)
        FROM fact_incremental
    UNION ALL SELECT 'fact_model_activity', unnest(['accepted_range', 'no_negative_downloads']), 'downloads_count', count(*)
        FROM fact_incremental WHERE downloads_count < 0
    UNION ALL SELECT 'fact_model_activity', unnest(['relationships', 'has_model_dimension']), 'model_key', count(*)
        FROM orphan_fact_rows WHERE dimension_name = 'model'
    UNION ALL SELECT 'fact_model_activity', 'recency', 'activity_date', if(max(activity_date) >= DATE '2025-02-27', 0, 1)
        FROM fact_incremental
)
SELECT table_name, check_name, column_name, coalesce(found, 0) AS failures, if(failures = 0, 'pass', 'error') AS status
FROM checks
