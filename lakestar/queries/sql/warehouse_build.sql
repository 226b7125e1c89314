-- uses: models_by_run, stg_datasets, stored_activity, monthly_versions
SELECT run_date, sizes.*
FROM monthly_runs AS r, LATERAL (
    SELECT unnest(['stg_models', 'int_models_tagged', 'dim_models', 'dim_authors', 'dim_tasks']),
        unnest(['staging', 'intermediate', 'marts', 'marts', 'marts']),
        unnest([models, models, models, authors, tasks])
    FROM (
        SELECT (SELECT count(*) FROM models_by_run WHERE run_no = r.run_no) AS models,
            (SELECT count(DISTINCT author) FROM models_by_run WHERE run_no = r.run_no) AS authors,
            (SELECT count(DISTINCT pipeline_tag) FROM models_by_run WHERE run_no = r.run_no) AS tasks
    )
    UNION ALL SELECT 'stg_datasets', 'staging',
        (SELECT count(*) FROM stg_datasets WHERE r.run_no = 3 OR ingested_at < r.run_date)
    UNION ALL SELECT 'scd_dim_models', 'snapshots', (SELECT count(*) FROM monthly_versions WHERE opened_by <= r.run_no)
    UNION ALL SELECT 'fact_model_activity', 'marts', (SELECT count(*) FROM stored_activity WHERE run_no <= r.run_no)
    UNION ALL SELECT 'dim_date', 'marts', r.run_date - DATE '2020-01-01' + 1
    UNION ALL SELECT 'task_categories', 'default', (SELECT count(*) FROM task_categories)
) AS sizes(table_name, layer, row_count)
