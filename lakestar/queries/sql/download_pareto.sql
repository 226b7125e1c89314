-- uses: stg_models
SELECT model_id, downloads_count, row_number() OVER ranking AS list_position,
    sum(downloads_count) OVER ranking::BIGINT AS cumulative_downloads,
    sum(downloads_count) OVER ranking / sum(downloads_count) OVER () AS cumulative_share,
    (sum(downloads_count) OVER ranking - downloads_count) * 100 < sum(downloads_count) OVER () * 80 AS in_head
FROM stg_models
WINDOW ranking AS (ORDER BY downloads_count DESC, model_id)
