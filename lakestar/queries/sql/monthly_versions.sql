-- The snapshot rules applied run by run; opened_by is the run that opened a version.
-- uses: models_by_run
WITH RECURSIVE states(model_id, run_no, opened_by, valid_from, closed, closed_at) AS (
    SELECT DISTINCT model_id, 0, NULL::INT, NULL::TIMESTAMP, NULL::INT, NULL::TIMESTAMP FROM models_by_run
    UNION ALL
    SELECT s.model_id, r.run_no,
        CASE WHEN m.model_id IS NULL THEN NULL WHEN s.opened_by IS NULL OR m.updated_at > s.valid_from THEN r.run_no
            ELSE s.opened_by END,
        if(s.opened_by IS NULL OR m.updated_at > s.valid_from, m.updated_at, s.valid_from),
        if(m.model_id IS NULL OR m.updated_at > s.valid_from, s.opened_by, NULL),
        if(m.model_id IS NULL, r.run_date::TIMESTAMP, m.updated_at)
    FROM states AS s
    JOIN monthly_runs AS r ON r.run_no = s.run_no + 1
    LEFT JOIN models_by_run AS m ON m.model_id = s.model_id AND m.run_no = r.run_no
)
SELECT m.*, opening.opened_by, opening.valid_from, closing.closed_at AS valid_to
FROM states AS opening
JOIN models_by_run AS m ON m.model_id = opening.model_id AND m.run_no = opening.run_no
LEFT JOIN states AS closing ON closing.model_id = opening.model_id AND closing.closed = opening.run_no
WHERE opening.opened_by = opening.run_no
