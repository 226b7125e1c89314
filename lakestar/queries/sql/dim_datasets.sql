-- uses: latest_datasets, popularity_tiers
SELECT md5(dataset_id) AS dataset_key, dataset_id, author,
    CASE WHEN author IN (FROM major_labs) THEN 'Major Lab'
        WHEN regexp_matches(author, 'university|academic') THEN 'Academic' ELSE 'Community' END AS author_type,
    paper_id, popularity_tier, (DATE '2025-03-01' - created_at::DATE)::INT AS dataset_age_days,
    created_at, updated_at, first_ingested_at, ingested_at
FROM latest_datasets JOIN popularity_tiers ON downloads_count BETWEEN lowest AND highest
