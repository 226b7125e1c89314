-- uses: int_models_tagged
WITH models AS (
    SELECT coalesce(domain_group, 'Other') AS domain_group, true AS is_listed,
        coalesce(model_id, id) IN (SELECT model_id FROM int_models_tagged) AS is_covered,
        if(downloads > 0, downloads, 0) AS downloads
    FROM catalog_models LEFT JOIN task_domains USING (pipeline_tag)
    UNION ALL
    SELECT domain_group, false, false, 0 FROM int_models_tagged
    WHERE model_id NOT IN (SELECT coalesce(model_id, id) FROM catalog_models)
)
SELECT domain_group, count(*) FILTER (is_listed) AS catalog_models, count(*) FILTER (is_covered) AS covered_models,
    count(*) FILTER (NOT is_listed) AS removed_models, sum(downloads)::BIGINT AS catalog_downloads,
    sum(if(is_covered, downloads, 0))::BIGINT AS covered_downloads,
    covered_downloads / nullif(catalog_downloads, 0) AS download_coverage
FROM models
GROUP BY domain_group
