-- uses: model_records
SELECT model_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY model_id ORDER BY updated_at) AS valid_to,
    valid_to IS NULL AS is_current, pipeline_tag, library_name, downloads_count, ingested_at AS first_ingested_at
FROM (
    FROM model_records
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, updated_at ORDER BY ingested_at NULLS LAST, source_file, raw_data) = 1
)
