-- Every raw row and landed line with its top-level fields typed.
WITH texts AS (
    SELECT 'models' AS feed, raw_data, ingested_at, source_file, NULL::BIGINT AS line_no FROM raw_models
    UNION ALL SELECT 'datasets', raw_data, ingested_at, source_file, NULL FROM raw_datasets
    UNION ALL SELECT DISTINCT 'landing', line, landed_at, file_path, line_no FROM landing_lines
), parsed AS (
    SELECT *, CASE WHEN json_valid(raw_data) AND regexp_matches(raw_data, '^\s*\{') THEN raw_data::JSON END AS document
    FROM texts
), converted AS (
    SELECT *,
        list_transform(json_extract(document, ['$.downloads', '$.likes']), lambda v: CASE
            WHEN json_type(v) = 'DOUBLE' THEN try_cast(trunc(v::DOUBLE) AS BIGINT)
            WHEN regexp_full_match(v ->> '$', '-?\d+') THEN try_cast(v ->> '$' AS BIGINT)
        END) AS counts,
        list_transform(json_extract_string(document, ['$.createdAt', '$.lastModified', '$._ingested_at']), lambda t: CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?)?')
                THEN try_cast(rtrim(t, 'Z') AS TIMESTAMP)
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?[+-]([01]\d|2[0-3]):[0-5]\d')
                THEN try_cast(t[:-7] AS TIMESTAMP) - try_cast(ltrim(t[-6:], '+') AS INTERVAL)
        END) AS times
    FROM parsed
)
SELECT feed, raw_data, ingested_at, source_file, line_no, document, counts,
    document ->> 'modelId' AS model_id,
    document ->> 'id' AS id,
    document ->> 'author' AS author,
    document ->> 'pipeline_tag' AS pipeline_tag,
    document ->> 'library_name' AS library_name,
    document ->> 'paperswithcode_id' AS paper_id,
    coalesce(counts[1], 0) AS downloads_count,
    coalesce(counts[2], 0) AS likes_count,
    CASE WHEN json_type(document, '$.tags') = 'ARRAY' THEN json_extract_string(document, '$.tags[*]') END AS tags_raw,
    times[1] AS created_at,
    times[2] AS updated_at,
    times[3] AS fetched_at
FROM converted
