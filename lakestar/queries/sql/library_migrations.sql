-- uses: fact_daily_backfill
SELECT from_library, to_library, count(*) AS move_count, count(DISTINCT model_id) AS model_count,
    sum(downloads_count)::BIGINT AS moved_downloads, min(activity_date) AS first_move, max(activity_date) AS last_move
FROM (
    SELECT *, lower(trim(library_name, ' ')) AS to_library,
        lag(to_library) OVER (PARTITION BY model_id ORDER BY activity_date) AS from_library
    FROM fact_daily_backfill
    WHERE to_library <> ''
)
WHERE from_library <> to_library
GROUP BY ALL
