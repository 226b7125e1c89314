-- uses: daily_records
WITH openings AS (
    FROM daily_records
    QUALIFY downloads_count >= 100
        AND downloads_count IS DISTINCT FROM lag(downloads_count) OVER (PARTITION BY model_id ORDER BY midnight)
)
SELECT o.model_id, o.midnight AS valid_from, min(later.midnight) AS valid_to, min(later.midnight) IS NULL AS is_current,
    o.downloads_count, o.popularity_tier
FROM openings AS o
LEFT JOIN daily_records AS later
    ON later.model_id = o.model_id AND later.midnight > o.midnight AND later.downloads_count <> o.downloads_count
GROUP BY ALL
