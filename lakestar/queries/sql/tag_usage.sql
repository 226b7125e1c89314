WITH uses AS (
    SELECT true AS is_model, downloads, unnest(list_distinct(tags)) AS tag FROM catalog_models
    UNION ALL SELECT false, downloads, unnest(list_distinct(tags)) FROM catalog_datasets
)
SELECT tag, if(contains(tag, ':'), split_part(tag, ':', 1), 'plain') AS tag_kind,
    count(*) FILTER (is_model) AS model_count, count(*) FILTER (NOT is_model) AS dataset_count,
    coalesce(sum(downloads) FILTER (is_model), 0)::BIGINT AS model_downloads,
    coalesce(sum(downloads) FILTER (NOT is_model), 0)::BIGINT AS dataset_downloads
FROM uses
WHERE tag <> ''
GROUP BY tag
