-- Each model's last daily fact row of each month.
-- uses: fact_daily_backfill
SELECT *, date_trunc('month', activity_date)::DATE AS month_start, strftime(activity_date, '%Y-%m') AS year_month
FROM fact_daily_backfill
QUALIFY row_number() OVER (PARTITION BY model_id, year_month ORDER BY activity_date DESC) = 1
