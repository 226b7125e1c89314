-- uses: landed_lines
SELECT source_file, feed, count(*) FILTER (status = 'loaded') AS loaded_rows,
    count(*) FILTER (status = 'rejected') AS rejected_rows
FROM landed_lines
WHERE status <> 'blank'
GROUP BY ALL
