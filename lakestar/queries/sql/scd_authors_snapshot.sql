-- A version is a longest run of consecutive builds in which an author has the same values.
-- uses: models_by_run, author_tiers
WITH models AS (
    SELECT *, count(pipeline_tag) OVER (PARTITION BY run_no, author, pipeline_tag) AS task_uses,
        count(library_name) OVER (PARTITION BY run_no, author, library_name) AS library_uses
    FROM models_by_run
    WHERE author IS NOT NULL
), authors AS (
    SELECT run_no, run_date, author AS author_name, sum(downloads_count) AS total_downloads,
        coalesce(first(pipeline_tag ORDER BY task_uses DESC, pipeline_tag), 'Unknown') AS primary_task,
        coalesce(first(library_name ORDER BY library_uses DESC, library_name), 'Unknown') AS primary_library
    FROM models
    GROUP BY ALL
), versions AS (
    SELECT author_name, author_tier, primary_task, primary_library, spell,
        min(run_date)::TIMESTAMP AS valid_from, max(run_no) AS last_run
    FROM (
        SELECT *, run_no - row_number() OVER (
            PARTITION BY author_name, author_tier, primary_task, primary_library ORDER BY run_no
        ) AS spell
        FROM authors JOIN author_tiers ON total_downloads BETWEEN lowest AND highest
    )
    GROUP BY ALL
)
SELECT author_name, author_tier, primary_task, primary_library,
    md5(author_name || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g')) AS scd_id,
    valid_from, run_date::TIMESTAMP AS valid_to, run_date IS NULL AS is_current
FROM versions LEFT JOIN monthly_runs ON run_no = last_run + 1
