-- uses: fact_daily_backfill
WITH boards AS (
    SELECT activity_date, model_id, dense_rank() OVER (ORDER BY activity_date) AS day_no,
        row_number() OVER (PARTITION BY activity_date ORDER BY downloads_count DESC, model_id)::INT AS place
    FROM fact_daily_backfill
    QUALIFY place <= 20
), pairs AS (
    SELECT coalesce(n.day_no, p.day_no + 1) AS day_no, coalesce(n.model_id, p.model_id) AS model_id,
        n.place AS list_position, p.place AS previous_position
    FROM boards AS n FULL JOIN boards AS p ON p.model_id = n.model_id AND p.day_no + 1 = n.day_no
)
SELECT activity_date, model_id, list_position, previous_position,
    CASE WHEN previous_position IS NULL THEN 'entered' WHEN list_position IS NULL THEN 'left'
        ELSE ['up', 'same', 'down'][2 + sign(list_position - previous_position)] END AS movement
FROM pairs JOIN (SELECT DISTINCT day_no, activity_date FROM boards) USING (day_no)
