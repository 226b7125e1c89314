-- uses: int_models_tagged
SELECT coalesce(m.domain_group, 'All') AS domain_group, coalesce(m.popularity_tier, 'All') AS popularity_tier,
    coalesce(m.author_type, 'All') AS author_type, count(*) AS model_count, count(DISTINCT author) AS author_count,
    count(DISTINCT library_name) AS library_count, sum(downloads_count)::BIGINT AS total_downloads,
    sum(likes_count)::BIGINT AS total_likes,
    sum(downloads_count) / (SELECT sum(downloads_count) FROM int_models_tagged) AS download_share
FROM int_models_tagged AS m
GROUP BY CUBE (m.domain_group, m.popularity_tier, m.author_type)
HAVING count(*) > 0
