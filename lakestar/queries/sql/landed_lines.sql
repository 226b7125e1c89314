-- Each landed line of a known feed once, with its fate.
-- uses: typed_documents
SELECT source_file, line_no, split_part(source_file, '/', 2) AS feed,
    CASE WHEN trim(raw_data, ' ') = '' THEN 'blank' WHEN document IS NULL THEN 'rejected' ELSE 'loaded' END AS status,
    raw_data, ingested_at, id
FROM typed_documents AS documents
WHERE documents.feed = 'landing' AND regexp_matches(source_file, '^bronze/(models|datasets)/')
