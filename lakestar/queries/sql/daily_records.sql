-- Each model's newest record of each load day, whatever its downloads.
-- uses: model_records
SELECT *, ingested_at::DATE AS activity_date, (ingested_at::DATE + 1)::TIMESTAMP AS midnight
FROM model_records
WHERE ingested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_id, ingested_at::DATE ORDER BY recency) = 1
