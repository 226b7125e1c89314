-- The fact only grows, so the last one that was released is the largest.
-- uses: models_by_run, stored_activity, checked_publish
WITH key_columns AS (
    SELECT *, unnest(['model_key', 'author_key', 'task_key', 'activity_date_key']) AS column_name FROM monthly_runs
), used AS (
    SELECT run_no, unnest(['model_key', 'author_key', 'task_key', 'activity_date_key']) AS column_name,
        unnest([model_key, author_key, task_key, activity_date_key::VARCHAR]) AS key_value
    FROM stored_activity
), members AS (
    SELECT run_no, unnest(['model_key', 'author_key', 'task_key']) AS column_name,
        unnest([md5(model_id), md5(author), md5(pipeline_tag)]) AS key_value
    FROM models_by_run
    UNION
    SELECT run_no, 'activity_date_key',
        strftime(unnest(generate_series(DATE '2020-01-01', run_date, INTERVAL 1 DAY)), '%Y%m%d')
    FROM monthly_runs
), counted AS (
    SELECT c.run_date, c.column_name, count(u.key_value) AS checked_rows,
        count(u.key_value) FILTER (m.key_value IS NULL) AS failures,
        count(DISTINCT u.key_value) FILTER (m.key_value IS NULL) AS missing_keys
    FROM key_columns AS c
    LEFT JOIN used AS u ON u.column_name = c.column_name AND u.run_no <= c.run_no
    LEFT JOIN members AS m ON m.run_no = c.run_no AND m.column_name = c.column_name AND m.key_value = u.key_value
    GROUP BY c.run_date, c.column_name
), releases AS (
    SELECT run_date, sandbox_fact_rows, published AND sum(failures) = 0 AS is_released
    FROM checked_publish JOIN counted USING (run_date)
    GROUP BY run_date, sandbox_fact_rows, published
)
SELECT counted.*, if(failures = 0, 'pass', 'error') AS status, is_released AS published,
    max(if(is_released, sandbox_fact_rows, 0)) OVER (ORDER BY run_date) AS live_fact_rows
FROM counted JOIN releases USING (run_date)
