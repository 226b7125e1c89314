-- uses: parent_links
WITH RECURSIVE links(a, b) AS MATERIALIZED (
    SELECT id, parent_id FROM parent_links UNION SELECT parent_id, id FROM parent_links
), smaller_relatives(id, kin) AS (
    SELECT id, id FROM catalog_models
    UNION
    SELECT b, kin FROM smaller_relatives JOIN links ON a = id WHERE kin < b
)
SELECT id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
    sum(coalesce(downloads, 0)) OVER (PARTITION BY family_id)::BIGINT AS family_downloads
FROM (SELECT id, min(kin) AS family_id FROM smaller_relatives GROUP BY id) JOIN catalog_models USING (id)
