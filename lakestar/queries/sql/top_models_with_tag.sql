SELECT id, row_number() OVER (ORDER BY downloads DESC NULLS LAST, id)::INT AS list_position,
    author, pipeline_tag, downloads, likes
FROM catalog_models
WHERE list_contains(tags, 'text-classification')
QUALIFY list_position <= 1000
