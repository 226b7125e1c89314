WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS models
    FROM (SELECT id, unnest(list_distinct(tags)) AS tag FROM catalog_models)
    WHERE tag <> ''
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_models, a.models AS a_models, b.models AS b_models,
    count(*) * (SELECT count(*) FROM catalog_models) / (a.models * b.models) AS lift
FROM uses AS a JOIN uses AS b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.models, b.models
HAVING count(*) >= 5
