-- The staged and tagged models as each monthly run sees them.
-- uses: model_records, monthly_runs
SELECT *, (run_date - created_at::DATE)::INT AS model_age_days
FROM model_records JOIN monthly_runs ON run_no = 3 OR ingested_at < run_date
QUALIFY row_number() OVER (PARTITION BY run_no, model_id ORDER BY recency) = 1 AND downloads_count >= 100
