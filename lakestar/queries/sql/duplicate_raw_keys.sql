-- uses: typed_documents
SELECT feed, if(feed = 'models', model_id, id) AS record_id, ingested_at, count(*) AS row_count,
    count(DISTINCT source_file) AS file_count, count(DISTINCT raw_data) AS document_count,
    min(downloads_count) AS min_downloads, max(downloads_count) AS max_downloads
FROM typed_documents
WHERE feed <> 'landing' AND record_id IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
