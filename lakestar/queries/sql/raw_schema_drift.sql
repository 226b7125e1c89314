-- uses: typed_documents
WITH objects AS (
    SELECT feed, ingested_at, document, count(*) OVER (PARTITION BY feed) AS feed_objects
    FROM typed_documents
    WHERE feed <> 'landing' AND document IS NOT NULL
), fields AS (
    SELECT *, unnest(json_keys(document)) AS field_name, unnest(json_type(document, '$.*')) AS sql_type FROM objects
)
SELECT feed, field_name,
    CASE WHEN sql_type = 'VARCHAR' THEN 'string' WHEN sql_type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL')
        THEN lower(sql_type) ELSE 'number' END AS json_type,
    count(*) AS row_count, count(*) / max(feed_objects) AS row_share,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM fields
GROUP BY ALL
