-- uses: int_models_tagged
WITH points AS (
    SELECT *, ln(downloads_count) AS x, ln(1 + likes_count::DOUBLE) AS y FROM int_models_tagged WHERE likes_count >= 0
), lines AS (
    SELECT domain_group, count(*) AS training_models, count(DISTINCT downloads_count) AS different,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY ALL
)
SELECT model_id, domain_group, downloads_count, likes_count, training_models,
    CASE WHEN different >= 3 THEN exp(intercept + slope * x) END AS fitted_likes_plus_one,
    (1 + likes_count::DOUBLE) / fitted_likes_plus_one AS like_ratio
FROM points JOIN lines USING (domain_group)
