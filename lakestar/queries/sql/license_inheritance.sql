-- uses: parent_links
WITH licensed AS (
    SELECT id, downloads,
        nullif(list_sort(list_distinct([tag[9:] FOR tag IN tags IF tag LIKE 'license:_%'])), []) AS licenses
    FROM catalog_models
), derived AS (
    SELECT DISTINCT child.*, base.licenses AS offered
    FROM parent_links JOIN licensed AS child USING (id) JOIN licensed AS base ON base.id = parent_id
)
SELECT array_to_string(offered, ', ') AS base_license, array_to_string(licenses, ', ') AS license,
    count(*) AS model_count, coalesce(sum(downloads), 0)::BIGINT AS total_downloads,
    NOT list_has_all(offered, licenses) AS is_relicensed
FROM derived
GROUP BY offered, licenses
