-- uses: fact_daily_backfill
SELECT f.model_id, f.activity_date, f.downloads_count, count(*)::INT AS baseline_days,
    median(b.downloads_count) AS baseline_downloads, f.downloads_count / median(b.downloads_count) AS spike_ratio
FROM fact_daily_backfill AS f
JOIN fact_daily_backfill AS b ON b.model_id = f.model_id AND f.activity_date - b.activity_date BETWEEN 1 AND 14
GROUP BY f.model_id, f.activity_date, f.downloads_count
HAVING baseline_days >= 3 AND f.downloads_count >= 3 * baseline_downloads
