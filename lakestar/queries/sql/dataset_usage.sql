-- uses: stg_models, latest_datasets
WITH named AS (
    SELECT model_id, author, downloads_count, tag[9:] AS dataset_id
    FROM (SELECT *, unnest(list_distinct(tags_raw)) AS tag FROM stg_models)
    WHERE tag LIKE 'dataset:_%'
)
SELECT dataset_id, record_count IS NOT NULL AS is_known, d.author AS dataset_author,
    d.downloads_count AS dataset_downloads, count(model_id) AS model_count, count(DISTINCT named.author) AS author_count,
    coalesce(sum(named.downloads_count), 0)::BIGINT AS model_downloads
FROM named FULL JOIN latest_datasets AS d USING (dataset_id)
GROUP BY ALL
