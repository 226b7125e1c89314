-- The snapshot rules applied to each model's load days one after the other.
-- uses: daily_records
WITH RECURSIVE days AS MATERIALIZED (
    SELECT model_id, midnight, updated_at, pipeline_tag, library_name, downloads_count, popularity_tier,
        downloads_count < 100 AS is_gone, row_number() OVER (PARTITION BY model_id ORDER BY midnight) AS day_no
    FROM daily_records
), states(model_id, day_no, opened_on, valid_from, closed, closed_at) AS (
    SELECT DISTINCT model_id, 0::BIGINT, NULL::BIGINT, NULL::TIMESTAMP, NULL::BIGINT, NULL::TIMESTAMP FROM days
    UNION ALL
    SELECT s.model_id, d.day_no,
        CASE WHEN is_gone THEN NULL WHEN opened_on IS NULL OR updated_at > valid_from THEN d.day_no ELSE opened_on END,
        if(opened_on IS NULL OR updated_at > valid_from, updated_at, valid_from),
        if(is_gone OR updated_at > valid_from, opened_on, NULL),
        if(is_gone, midnight, updated_at)
    FROM states AS s JOIN days AS d ON d.model_id = s.model_id AND d.day_no = s.day_no + 1
)
SELECT d.model_id, row_number() OVER (PARTITION BY d.model_id ORDER BY d.day_no)::INT AS version_no,
    midnight AS opened_at, opening.valid_from, closing.closed_at AS valid_to, closing.closed_at IS NULL AS is_current,
    pipeline_tag, library_name, downloads_count, popularity_tier
FROM states AS opening
JOIN days AS d ON d.model_id = opening.model_id AND d.day_no = opening.day_no
LEFT JOIN states AS closing ON closing.model_id = opening.model_id AND closing.closed = opening.day_no
WHERE opening.opened_on = opening.day_no
