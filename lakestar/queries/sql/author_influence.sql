-- uses: parent_links
WITH RECURSIVE votes AS MATERIALIZED (
    SELECT author, parent_author, 1 / count(*) OVER (PARTITION BY author) AS share
    FROM (SELECT DISTINCT id, parent_id, author, parent_author FROM parent_links WHERE author <> parent_author)
), scores(step, author, n, score) AS (
    SELECT 0, author, count(*) OVER (), 1 / count(*) OVER () FROM catalog_models WHERE author IS NOT NULL GROUP BY author
    UNION ALL
    SELECT step + 1, scores.author, n, 0.15 / n + 0.85 * (coalesce(inflow, 0) + coalesce(stranded, 0) / n)
    FROM scores
    LEFT JOIN (
        SELECT parent_author, sum(score * share) AS inflow FROM scores JOIN votes USING (author) GROUP BY ALL
    ) ON parent_author = scores.author,
    (SELECT sum(score) AS stranded FROM scores ANTI JOIN votes USING (author))
    WHERE step < 20
)
SELECT author, (SELECT count(*) FROM votes WHERE parent_author = scores.author) AS incoming_weight, score AS influence
FROM scores
WHERE step = 20
