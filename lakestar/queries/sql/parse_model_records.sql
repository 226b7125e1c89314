-- uses: typed_documents
SELECT model_id, id AS model_name, author, pipeline_tag, library_name, downloads_count, likes_count, tags_raw,
    created_at, updated_at, fetched_at, ingested_at, source_file
FROM typed_documents
WHERE feed = 'models'
