-- uses: stg_models, latest_datasets
WITH m AS (
    SELECT author, count(*) AS n, sum(downloads_count)::BIGINT AS downloads, min(created_at) AS created
    FROM stg_models GROUP BY author
), d AS (
    SELECT author, count(*) AS n, sum(downloads_count)::BIGINT AS downloads, min(created_at) AS created,
        count(DISTINCT paper_id) AS papers
    FROM latest_datasets GROUP BY author
)
SELECT author, CASE WHEN d.n IS NULL THEN 'models' WHEN m.n IS NULL THEN 'datasets' ELSE 'both' END AS publishes,
    coalesce(m.n, 0) AS model_count, coalesce(m.downloads, 0) AS model_downloads, coalesce(d.n, 0) AS dataset_count,
    coalesce(d.downloads, 0) AS dataset_downloads, coalesce(papers, 0) AS paper_count,
    least(m.created, d.created) AS first_created
FROM m FULL JOIN d USING (author)
WHERE author IS NOT NULL
