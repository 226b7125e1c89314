-- uses: scd_daily_backfill
SELECT model_id, version_no,
    CASE WHEN valid_from IS NULL THEN 'no_start' WHEN valid_to < valid_from THEN 'inverted'
        WHEN valid_from < previous_end THEN 'overlap' WHEN valid_from > previous_end THEN 'gap' END AS problem,
    valid_from, valid_to, previous_end
FROM (
    SELECT *, (
        SELECT max(earlier.valid_to) FROM scd_daily_backfill AS earlier
        WHERE earlier.model_id = v.model_id AND earlier.version_no < v.version_no
    ) AS previous_end
    FROM scd_daily_backfill AS v
)
WHERE problem IS NOT NULL
