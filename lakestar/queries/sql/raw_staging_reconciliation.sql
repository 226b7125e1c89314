-- uses: model_records
SELECT source_file, max(all_rows) AS raw_rows, max(all_rows) - count(model_id) AS keyless_rows,
    count(*) FILTER (recency > 1) AS superseded_rows,
    count(*) FILTER (recency = 1 AND downloads_count < 100) AS below_threshold_rows,
    count(*) FILTER (recency = 1 AND downloads_count >= 100) AS staged_rows
FROM (SELECT source_file, count(*) AS all_rows FROM raw_models GROUP BY ALL) LEFT JOIN model_records USING (source_file)
GROUP BY ALL
