-- uses: stg_models, unaccepted_models
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT 'not_null', 'model_id', 'error', count(*) - count(model_id) FROM stg_models
    UNION ALL SELECT 'not_null', 'downloads_count', 'error', count(*) - count(downloads_count) FROM stg_models
    UNION ALL SELECT 'unique', 'model_id', 'error', count(*)
        FROM (SELECT model_id FROM stg_models GROUP BY model_id HAVING count(model_id) > 1)
    UNION ALL SELECT 'accepted_range', 'downloads_count', 'error', count(*) FROM stg_models WHERE downloads_count < 0
    UNION ALL SELECT 'accepted_values', 'pipeline_tag', 'warn', count(*) FROM unaccepted_models WHERE run_no = 3
) AS checks(check_name, column_name, severity, failures)
