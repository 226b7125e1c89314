-- uses: landed_lines
SELECT feed, day::DATE AS folder_date, count(DISTINCT source_file) AS file_count, count(*) AS line_count,
    count(*) FILTER (status = 'loaded') AS record_count, count(DISTINCT id) AS distinct_ids
FROM landed_lines
JOIN generate_series(TIMESTAMP '2025-03-02', TIMESTAMP '2025-03-05', INTERVAL 1 DAY) AS days(day)
    ON starts_with(source_file, 'bronze/' || feed || strftime(day, '/year=%Y/month=%m/day=%d/'))
GROUP BY ALL
