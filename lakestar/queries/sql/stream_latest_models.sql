-- uses: model_records
SELECT model_id, author, pipeline_tag, library_name, downloads_count, likes_count, updated_at, ingested_at, source_file,
    downloads_count >= 100 AS is_staged
FROM model_records
WHERE recency = 1
