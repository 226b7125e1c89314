-- uses: typed_documents
WITH fields AS (
    SELECT feed, source_file, document,
        unnest([if(feed = 'models', 'modelId', 'id'), 'downloads', 'likes', 'createdAt', 'lastModified']) AS field_name,
        unnest([0, counts[1], counts[2], year(created_at), year(updated_at)]) AS converted
    FROM typed_documents
    WHERE document IS NOT NULL
), findings AS (
    SELECT feed, source_file, field_name,
        CASE WHEN (document ->> field_name) IS NULL THEN 'missing' WHEN converted IS NULL THEN 'unreadable'
            WHEN converted < 0 THEN 'negative' END AS problem
    FROM fields
    UNION ALL SELECT feed, source_file, 'raw_data', 'unreadable' FROM typed_documents WHERE document IS NULL
)
SELECT *, count(*) AS row_count FROM findings WHERE feed <> 'landing' AND problem IS NOT NULL GROUP BY ALL
