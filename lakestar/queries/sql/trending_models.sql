-- uses: weekly_models
SELECT w.week_start, w.domain_group,
    row_number() OVER (
        PARTITION BY w.week_start, w.domain_group
        ORDER BY (w.downloads_count - p.downloads_count) / p.downloads_count DESC, w.model_id
    )::INT AS list_position,
    w.model_id, w.downloads_count, p.downloads_count AS previous_downloads,
    (w.downloads_count - p.downloads_count) / p.downloads_count AS growth
FROM weekly_models AS w
JOIN weekly_models AS p ON p.model_id = w.model_id AND p.week_start = w.week_start - 7
WHERE p.downloads_count < w.downloads_count
QUALIFY list_position <= 10
