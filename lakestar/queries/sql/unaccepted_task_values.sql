-- uses: unaccepted_models
SELECT pipeline_tag, count(*) AS model_count, sum(downloads_count)::BIGINT AS total_downloads,
    first(model_id ORDER BY downloads_count DESC, model_id) AS top_model_id, fixable
FROM unaccepted_models
WHERE run_no = 3
GROUP BY ALL
