-- Each model's last daily fact row of each week.
-- uses: fact_daily_backfill
SELECT *, date_trunc('week', activity_date)::DATE AS week_start
FROM fact_daily_backfill
QUALIFY row_number() OVER (PARTITION BY model_id, week_start ORDER BY activity_date DESC) = 1
