-- uses: fact_daily_backfill
SELECT * FROM fact_daily_backfill
