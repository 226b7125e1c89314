-- uses: fact_daily_backfill
WITH days AS (
    SELECT unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM fact_daily_backfill
), grid AS (
    FROM (SELECT DISTINCT pipeline_tag FROM fact_daily_backfill WHERE pipeline_tag IS NOT NULL), days
), representing AS (
    FROM days JOIN fact_daily_backfill ON activity_date BETWEEN report_date - 6 AND report_date
    QUALIFY row_number() OVER (PARTITION BY model_id, report_date ORDER BY activity_date DESC) = 1
), totals AS (
    SELECT pipeline_tag, report_date, count(model_id) AS model_count,
        count(*) FILTER (activity_date < report_date) AS carried_models,
        coalesce(sum(downloads_count), 0)::BIGINT AS total_downloads
    FROM grid LEFT JOIN representing USING (pipeline_tag, report_date)
    GROUP BY ALL
)
SELECT *, avg(total_downloads) OVER (PARTITION BY pipeline_tag ORDER BY report_date ROWS 6 PRECEDING) AS avg_downloads_7d
FROM totals
