-- uses: fact_incremental, fact_full_refresh
WITH incremental AS (
    SELECT model_id, author, pipeline_tag, library_name, popularity_tier, downloads_count, likes_count FROM fact_incremental
), refreshed AS (
    SELECT model_id, author, pipeline_tag, library_name, popularity_tier, downloads_count, likes_count FROM fact_full_refresh
)
SELECT 'incremental' AS side, *, count(*) AS surplus_rows FROM (FROM incremental EXCEPT ALL FROM refreshed) GROUP BY ALL
UNION ALL
SELECT 'full_refresh', *, count(*) FROM (FROM refreshed EXCEPT ALL FROM incremental) GROUP BY ALL
