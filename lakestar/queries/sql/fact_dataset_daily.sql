-- uses: typed_documents, popularity_tiers
SELECT id AS dataset_id, ingested_at::DATE AS activity_date, md5(id || '-' || activity_date) AS activity_id,
    md5(id) AS dataset_key, strftime(activity_date, '%Y%m%d')::INT AS activity_date_key, author, popularity_tier,
    downloads_count, likes_count,
    CASE WHEN downloads_count > 0 THEN sign(likes_count)
        * ((abs(likes_count::HUGEINT) * 2000000 + downloads_count) // (2 * downloads_count::HUGEINT)) / 1000
    END AS likes_per_1k_downloads,
    ingested_at
FROM typed_documents JOIN popularity_tiers ON downloads_count BETWEEN lowest AND highest
WHERE feed = 'datasets' AND id IS NOT NULL AND ingested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, activity_date ORDER BY ingested_at DESC, source_file DESC, raw_data DESC) = 1
