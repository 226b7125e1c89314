-- uses: weekly_models
SELECT week_start,
    CASE is_generative WHEN true THEN 'generative' WHEN false THEN 'non_generative' ELSE 'unknown' END AS task_kind,
    count(*) AS model_count, sum(downloads_count)::BIGINT AS total_downloads,
    count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS model_share,
    sum(downloads_count) / sum(sum(downloads_count)) OVER (PARTITION BY week_start) AS download_share
FROM weekly_models LEFT JOIN task_categories USING (pipeline_tag)
GROUP BY week_start, is_generative
