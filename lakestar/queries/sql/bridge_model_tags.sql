-- uses: stg_models
WITH tags AS (
    SELECT model_id, tag, CASE
        WHEN regexp_matches(tag, '^(license|dataset|base_model):') THEN split_part(tag, ':', 1)
        -- The language codes of ISO 639-1.
        WHEN tag IN string_split(
            'multilingual aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da '
            || 'de dv dz ee el en eo es et eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id '
            || 'ie ig ii ik io is it iu ja jv ka kg ki kj kk kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv '
            || 'mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no nr nv ny oc oj om or os pa pi pl ps pt qu rm rn '
            || 'ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw ta te tg th ti tk tl tn to tr ts tt tw '
            || 'ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu', ' ') THEN 'language'
        ELSE 'topic'
    END AS tag_kind
    FROM (SELECT model_id, unnest(list_distinct(tags_raw)) AS tag FROM stg_models)
    WHERE tag <> ''
), kinds AS (
    SELECT model_id, unnest(['license', 'dataset', 'base_model', 'language', 'topic']) AS tag_kind FROM stg_models
)
SELECT md5(model_id) AS model_key, tag, tag_kind, 1 / count(*) OVER (PARTITION BY model_id, tag_kind) AS weight
FROM kinds LEFT JOIN tags USING (model_id, tag_kind)
