SELECT id,
    if(trim(author, ' ') <> '', lower(trim(author, ' ')), 'Unknown') AS author_clean,
    if(trim(pipeline_tag, ' ') <> '', lower(trim(pipeline_tag, ' ')), 'Unknown') AS task_clean,
    if(trim(library_name, ' ') <> '', lower(trim(library_name, ' ')), 'Unknown') AS library_clean
FROM catalog_models
