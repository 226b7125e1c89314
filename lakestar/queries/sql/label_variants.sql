WITH spellings AS (
    SELECT column_name, spelling, lower(trim(spelling, ' ')) AS label, count(*) AS models
    FROM (
        SELECT unnest(['author', 'pipeline_tag', 'library_name']) AS column_name,
            unnest([author, pipeline_tag, library_name]) AS spelling
        FROM catalog_models
    )
    GROUP BY ALL
)
SELECT column_name, label, count(*) AS spelling_count, sum(models)::BIGINT AS model_count,
    first(spelling ORDER BY models DESC, spelling) AS usual_spelling, model_count - max(models) AS deviating_models
FROM spellings
WHERE label <> ''
GROUP BY column_name, label
HAVING count(*) > 1
