-- uses: typed_documents
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY model_id ORDER BY ingested_at DESC NULLS FIRST, source_file DESC, raw_data DESC
    ) AS recency
    FROM typed_documents
    WHERE feed = 'models'
)
SELECT if(ingested_at < TIMESTAMP '2025-02-01' AND (model_id IS NULL OR recency > 1), 'archive', 'active') AS stored_in,
    model_id, raw_data, ingested_at, source_file
FROM ranked
