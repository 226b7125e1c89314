-- uses: fact_daily_backfill, scd_daily_backfill
SELECT f.model_id, activity_date, f.downloads_count, version_no, valid_from, v.library_name AS version_library,
    v.popularity_tier AS version_tier, v.popularity_tier <> f.popularity_tier AS tier_differs
FROM fact_daily_backfill AS f
LEFT JOIN scd_daily_backfill AS v
    ON v.model_id = f.model_id AND valid_from <= ingested_at AND coalesce(valid_to, 'infinity') > ingested_at
QUALIFY row_number() OVER (PARTITION BY f.model_id, activity_date ORDER BY version_no DESC) = 1
