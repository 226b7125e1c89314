-- Keys and ranges hold by construction, so only the two integrity tests and recency can end in an error.
-- uses: models_by_run, stored_activity, unaccepted_models
WITH runs AS (
    SELECT r.run_date, count(f.model_id) AS fact_rows,
        2 * (count(f.model_id) > count(m.model_id))::INT + if(max(activity_date) >= r.run_date - 2, 0, 1) AS failed_checks,
        (r.run_no IN (SELECT run_no FROM unaccepted_models))::INT AS warned_checks,
        (SELECT count(*) FROM models_by_run WHERE run_no = r.run_no) AS model_rows
    FROM monthly_runs AS r
    LEFT JOIN stored_activity AS f ON f.run_no <= r.run_no
    LEFT JOIN models_by_run AS m ON m.run_no = r.run_no AND m.model_id = f.model_id
    GROUP BY r.run_no, r.run_date
)
SELECT runs.run_date, runs.failed_checks, runs.warned_checks, runs.failed_checks = 0 AS published,
    runs.fact_rows AS sandbox_fact_rows, coalesce(live.fact_rows, 0) AS live_fact_rows,
    coalesce(live.model_rows, 0) AS live_model_rows
FROM runs LEFT JOIN runs AS live ON live.failed_checks = 0 AND live.run_date <= runs.run_date
QUALIFY row_number() OVER (PARTITION BY runs.run_date ORDER BY live.run_date DESC) = 1
