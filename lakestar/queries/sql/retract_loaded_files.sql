-- Builds each table from all rows and from the remaining ones. Columns that follow from the compared ones are left out.
-- uses: model_records
WITH records AS (
    SELECT *
    FROM model_records JOIN (VALUES ('old'), ('new')) AS sides(side)
        ON side = 'old' OR NOT regexp_matches(source_file, '^bronze/models/year=2025/month=(01/day=15|02/day=28)/')
), models AS (
    FROM records
    QUALIFY row_number() OVER (PARTITION BY side, model_id ORDER BY recency) = 1 AND downloads_count >= 100
), days AS (
    FROM records
    WHERE ingested_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, model_id, ingested_at::DATE ORDER BY recency) = 1
        AND downloads_count >= 100
), voted AS (
    SELECT *, count(pipeline_tag) OVER (PARTITION BY side, author, pipeline_tag) AS task_uses,
        count(library_name) OVER (PARTITION BY side, author, library_name) AS library_uses
    FROM models
    WHERE author IS NOT NULL
), built(side, table_name, row_key, downloads, content) AS (
    SELECT side, 'stg_models', model_id, downloads_count, json_array(
        model_name, author, pipeline_tag, library_name, likes_count, tags_raw, created_at, updated_at, ingested_at,
        source_file
    )::VARCHAR
    FROM models
    UNION ALL
    SELECT side, 'fact_daily_backfill', md5(model_id || '-' || ingested_at::DATE), downloads_count,
        json_array(author, pipeline_tag, library_name, likes_count, created_at::DATE, ingested_at)::VARCHAR
    FROM days
    UNION ALL
    SELECT side, 'dim_authors', author, sum(downloads_count)::BIGINT, json_array(
        count(*), sum(likes_count)::BIGINT, max(downloads_count), min(created_at), max(updated_at),
        coalesce(first(pipeline_tag ORDER BY task_uses DESC, pipeline_tag), 'Unknown'),
        coalesce(first(library_name ORDER BY library_uses DESC, library_name), 'Unknown')
    )::VARCHAR
    FROM voted
    GROUP BY side, author
)
SELECT table_name, row_key,
    CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.downloads AS old_downloads, n.downloads AS new_downloads
FROM (FROM built WHERE side = 'old') AS o FULL JOIN (FROM built WHERE side = 'new') AS n USING (table_name, row_key)
WHERE o.downloads IS DISTINCT FROM n.downloads OR o.content IS DISTINCT FROM n.content
