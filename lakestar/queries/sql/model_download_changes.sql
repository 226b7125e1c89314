-- uses: fact_daily_backfill
SELECT model_id, activity_date, downloads_count, (activity_date - lag(activity_date) OVER history)::INT AS gap_days,
    downloads_count - lag(downloads_count) OVER history AS download_change,
    likes_count - lag(likes_count) OVER history AS like_change,
    download_change / gap_days AS change_per_day
FROM fact_daily_backfill
WINDOW history AS (PARTITION BY model_id ORDER BY activity_date)
