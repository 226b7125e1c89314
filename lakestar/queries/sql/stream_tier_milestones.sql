-- uses: model_records, popularity_tiers
SELECT model_id, tiers.popularity_tier, ingested_at AS reached_at, first_seen, downloads_count
FROM (
    SELECT *, min(ingested_at) OVER (PARTITION BY model_id) AS first_seen
    FROM model_records
    WHERE ingested_at IS NOT NULL AND downloads_count >= 100
)
JOIN popularity_tiers AS tiers ON downloads_count >= lowest AND tiers.popularity_tier <> 'Emerging'
QUALIFY row_number() OVER (PARTITION BY model_id, tiers.popularity_tier ORDER BY ingested_at, downloads_count DESC) = 1
    AND ingested_at > first_seen
