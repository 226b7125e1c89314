-- uses: scd_popularity_history
WITH days AS (
    SELECT unnest(generate_series(min(valid_from), max(valid_from), INTERVAL 1 DAY)) AS day FROM scd_popularity_history
)
SELECT day::DATE AS as_of_date, popularity_tier, count(*) AS model_count,
    sum(downloads_count)::BIGINT AS total_downloads, count(valid_to) AS changed_since
FROM days JOIN scd_popularity_history ON valid_from <= day AND (valid_to IS NULL OR valid_to > day)
WHERE isodow(day) = 1
GROUP BY ALL
