-- uses: parent_links
WITH RECURSIVE reached(base, id, links) USING KEY (base, id) AS (
    SELECT DISTINCT parent_id, parent_id, 0 FROM parent_links
    UNION ALL
    SELECT DISTINCT reached.base, parent_links.id, reached.links + 1
    FROM reached
    JOIN parent_links ON parent_links.parent_id = reached.id
    ANTI JOIN recurring.reached AS known ON known.base = reached.base AND known.id = parent_links.id
)
SELECT base.id, base.author, count(*) FILTER (links = 1) AS child_count, count(*) AS descendant_count,
    coalesce(sum(descendant.downloads), 0)::BIGINT AS descendant_downloads, max(links) AS generations
FROM reached
JOIN catalog_models AS base ON base.id = reached.base
JOIN catalog_models AS descendant ON descendant.id = reached.id
WHERE links > 0
GROUP BY ALL
