-- uses: typed_documents
SELECT id AS dataset_id, author, paper_id, downloads_count, likes_count, created_at, updated_at, ingested_at,
    count(*) OVER (PARTITION BY id) AS record_count, min(ingested_at) OVER (PARTITION BY id) AS first_ingested_at
FROM typed_documents
WHERE feed = 'datasets' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC NULLS FIRST, source_file DESC, raw_data DESC) = 1
