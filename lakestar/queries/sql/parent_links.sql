-- One row per tag that names another catalogue model as a base.
SELECT child.id, child.author, child.place, parent.id AS parent_id, parent.author AS parent_author
FROM (SELECT id, author, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM catalog_models) AS child
JOIN catalog_models AS parent ON child.tag = 'base_model:' || parent.id AND parent.id <> child.id
