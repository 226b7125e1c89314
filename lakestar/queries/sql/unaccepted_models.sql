-- The staged models of each run whose task tag is not accepted.
-- uses: models_by_run, task_domains
WITH accepted AS (
    SELECT pipeline_tag FROM task_domains
    WHERE pipeline_tag NOT IN ('depth-estimation', 'text-to-speech', 'tabular-regression')
    UNION ALL SELECT unnest(['text-to-video', 'multimodal', 'audio-text-to-text'])
)
SELECT *, lower(trim(pipeline_tag, ' ')) IN (FROM accepted) AS fixable
FROM models_by_run
WHERE pipeline_tag NOT IN (FROM accepted)
