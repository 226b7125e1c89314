-- uses: fact_daily_backfill
SELECT model_id, min(activity_date) AS start_date, max(activity_date) AS end_date, count(*)::INT AS load_days,
    max(downloads_count) AS peak_downloads, max(activity_date) = max(last_day) AS is_ongoing
FROM (
    SELECT *, max(activity_date) OVER () AS last_day,
        dense_rank() OVER (ORDER BY activity_date) - row_number() OVER (PARTITION BY model_id ORDER BY activity_date) AS streak
    FROM fact_daily_backfill
)
GROUP BY model_id, streak
