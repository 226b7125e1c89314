-- uses: typed_documents
SELECT id AS dataset_id, author, tags_raw, downloads_count, likes_count, paper_id, created_at, updated_at, ingested_at,
    TIMESTAMP '2025-03-01' AS loaded_at, 'stg_datasets' AS model_name_audit
FROM typed_documents
WHERE feed = 'datasets' AND id IS NOT NULL
