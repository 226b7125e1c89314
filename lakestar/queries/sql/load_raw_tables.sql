-- uses: landed_lines
WITH stored AS (SELECT feed, source_file, count(*) AS stored_rows FROM typed_documents GROUP BY ALL)
SELECT source_file, feed, stored_rows IS NOT NULL AS skipped,
    count(*) FILTER (status = 'loaded' AND stored_rows IS NULL) AS loaded_rows,
    count(*) FILTER (status = 'rejected' AND stored_rows IS NULL) AS rejected_rows,
    count(*) FILTER (status = 'blank' AND stored_rows IS NULL) AS blank_rows,
    coalesce(stored_rows, loaded_rows) AS raw_rows
FROM landed_lines LEFT JOIN stored USING (feed, source_file)
GROUP BY source_file, feed, stored_rows
