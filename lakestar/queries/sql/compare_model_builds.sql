-- uses: models_by_run
WITH pairs AS (
    SELECT model_id, o.popularity_tier AS old_tier, n.popularity_tier AS new_tier,
        array_to_string(list_filter(
            ['author', 'created_at', 'domain_group', 'library_name', 'model_name', 'pipeline_tag', 'popularity_tier',
                'tags_raw', 'updated_at'],
            lambda name: json_extract(to_json(o), name)::VARCHAR IS DISTINCT FROM json_extract(to_json(n), name)::VARCHAR
        ), ',') AS differing
    FROM (FROM models_by_run WHERE run_no = 2) AS o FULL JOIN (FROM models_by_run WHERE run_no = 3) AS n USING (model_id)
)
SELECT model_id,
    CASE WHEN old_tier IS NULL THEN 'added' WHEN new_tier IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    if(change_type = 'changed', differing, NULL) AS changed_columns, old_tier, new_tier
FROM pairs
WHERE differing <> ''
