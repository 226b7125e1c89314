-- uses: parent_links
WITH RECURSIVE parents AS MATERIALIZED (
    SELECT id, arg_min(parent_id, place) AS parent_id FROM catalog_models LEFT JOIN parent_links USING (id) GROUP BY id
), rooted(id, root_id, depth) AS (
    SELECT id, id, 0 FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT parents.id, root_id, depth + 1 FROM rooted JOIN parents ON parents.parent_id = rooted.id
)
SELECT id, parent_id, root_id, depth, root_id IS NULL AS reaches_cycle FROM parents LEFT JOIN rooted USING (id)
