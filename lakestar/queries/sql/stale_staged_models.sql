-- uses: model_records
WITH latest AS (
    FROM model_records
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY fetched_at DESC NULLS LAST, downloads_count DESC) = 1
)
SELECT model_id, staged.source_file, staged.fetched_at AS staged_fetched_at, latest.fetched_at AS latest_fetched_at,
    epoch(latest.fetched_at - staged.fetched_at) / 3600 AS hours_behind,
    staged.downloads_count AS staged_downloads, latest.downloads_count AS latest_downloads
FROM model_records AS staged JOIN latest USING (model_id)
WHERE staged.recency = 1 AND staged.downloads_count >= 100 AND staged.fetched_at < latest.fetched_at
