-- uses: fact_daily_backfill
SELECT model_id, activity_date, activity_id, pipeline_tag, coalesce(display_name, pipeline_tag) AS task_display_name,
    popularity_tier, downloads_count, likes_count, ingested_at
FROM fact_daily_backfill LEFT JOIN task_categories USING (pipeline_tag)
