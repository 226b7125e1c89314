-- uses: monthly_versions
SELECT model_id, model_name, author, pipeline_tag, library_name, downloads_count, likes_count, popularity_tier,
    domain_group, created_at, updated_at,
    md5(concat(model_id, '-', strftime(updated_at, '%Y-%m-%d %H:%M:%S.%g'))) AS scd_id,
    valid_from, valid_to, valid_to IS NULL AS is_current
FROM monthly_versions
