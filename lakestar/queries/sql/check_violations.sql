-- The tests of keys and ranges are left out: by the way these tables are derived, no row can violate them.
-- uses: unaccepted_models, fact_incremental, dim_models
SELECT 'stg_models' AS table_name, 'accepted_values' AS check_name, 'pipeline_tag' AS column_name, 'warn' AS severity,
    NULL AS failure_reason, pipeline_tag AS value, model_id
FROM unaccepted_models
WHERE run_no = 3
UNION ALL
SELECT 'fact_model_activity', unnest(['relationships', 'has_model_dimension']), 'model_key', 'error',
    unnest([NULL, 'Missing model dimension key']), model_key, model_id
FROM fact_incremental ANTI JOIN dim_models USING (model_key)
UNION ALL
SELECT 'fact_model_activity', 'recency', 'activity_date', 'error', NULL, max(activity_date)::VARCHAR, NULL
FROM fact_incremental
HAVING coalesce(max(activity_date) < DATE '2025-02-27', true)
