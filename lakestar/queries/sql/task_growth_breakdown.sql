-- uses: monthly_models
WITH pairs AS (
    SELECT coalesce(n.month_start, p.month_start + INTERVAL 1 MONTH) AS later_month,
        p.pipeline_tag AS old_tag, n.pipeline_tag AS new_tag, p.downloads_count AS earlier, n.downloads_count AS later,
        unnest(list_distinct([p.pipeline_tag, n.pipeline_tag])) AS tag
    FROM monthly_models AS p
    FULL JOIN monthly_models AS n ON n.model_id = p.model_id AND n.month_start = p.month_start + INTERVAL 1 MONTH
)
SELECT strftime(later_month, '%Y-%m') AS year_month, tag AS pipeline_tag,
    sum(if(old_tag = tag, earlier, 0))::BIGINT AS previous_downloads,
    sum(if(earlier IS NULL, later, 0))::BIGINT AS entered_downloads,
    sum(if(later IS NULL, earlier, 0))::BIGINT AS left_downloads,
    sum(if(earlier IS NOT NULL AND old_tag IS DISTINCT FROM tag, later, 0))::BIGINT AS moved_in_downloads,
    sum(if(later IS NOT NULL AND new_tag IS DISTINCT FROM tag, earlier, 0))::BIGINT AS moved_out_downloads,
    sum(if(old_tag = new_tag, later - earlier, 0))::BIGINT AS staying_change,
    sum(if(new_tag = tag, later, 0))::BIGINT AS total_downloads
FROM pairs
WHERE later_month > (SELECT min(month_start) FROM monthly_models)
    AND later_month <= (SELECT max(month_start) FROM monthly_models)
GROUP BY later_month, tag
