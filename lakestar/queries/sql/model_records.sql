-- Every raw model row that has a key, classified. recency is 1 for the model's newest row.
-- uses: typed_documents, task_domains, popularity_tiers
SELECT model_id, id AS model_name, author, pipeline_tag, library_name, downloads_count, likes_count, tags_raw,
    created_at, updated_at, fetched_at, ingested_at, source_file, raw_data,
    coalesce(domain_group, 'Other') AS domain_group, popularity_tier,
    if(author IN (FROM major_labs), 'Major Lab',
        if(regexp_matches(author, 'university|academic'), 'Academic', 'Community')) AS author_type,
    sign(likes_count) * ((abs(likes_count::HUGEINT) * 2000000 + downloads_count) // nullif(2 * downloads_count::HUGEINT, 0))
        / 1000 AS likes_per_1k_downloads,
    row_number() OVER (
        PARTITION BY model_id ORDER BY ingested_at DESC NULLS FIRST, source_file DESC, raw_data DESC
    ) AS recency
FROM typed_documents
LEFT JOIN task_domains USING (pipeline_tag)
JOIN popularity_tiers ON downloads_count BETWEEN lowest AND highest
WHERE feed = 'models' AND model_id IS NOT NULL
