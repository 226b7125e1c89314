-- uses: int_models_tagged
SELECT domain_group, quarter_start, format('Q{}-{}', quarter(quarter_start), year(quarter_start)) AS quarter_label,
    count(*) AS model_count,
    sum(count(*)) OVER (PARTITION BY domain_group ORDER BY quarter_start)::BIGINT AS cumulative_models,
    sum(downloads_count)::BIGINT AS total_downloads, median(downloads_count) AS median_downloads,
    avg((downloads_count >= 100000)::INT) AS popular_share
FROM (SELECT *, date_trunc('quarter', created_at)::DATE AS quarter_start FROM int_models_tagged)
WHERE created_at IS NOT NULL
GROUP BY domain_group, quarter_start
