-- uses: monthly_models
WITH pairs AS (
    SELECT coalesce(n.month_start, p.month_start + INTERVAL 1 MONTH) AS later_month,
        coalesce(p.popularity_tier, 'Absent') AS from_tier, coalesce(n.popularity_tier, 'Absent') AS to_tier
    FROM monthly_models AS p
    FULL JOIN monthly_models AS n ON n.model_id = p.model_id AND n.month_start = p.month_start + INTERVAL 1 MONTH
)
SELECT strftime(later_month, '%Y-%m') AS year_month, from_tier, to_tier, count(*) AS model_count,
    count(*) / sum(count(*)) OVER (PARTITION BY later_month, from_tier) AS from_share
FROM pairs
WHERE later_month > (SELECT min(month_start) FROM monthly_models)
    AND later_month <= (SELECT max(month_start) FROM monthly_models)
GROUP BY later_month, from_tier, to_tier
