-- uses: int_models_tagged
WITH authors AS (
    SELECT domain_group, sum(downloads_count) AS x,
        row_number() OVER (PARTITION BY domain_group ORDER BY sum(downloads_count)) AS i,
        count(*) OVER (PARTITION BY domain_group) AS n,
        sum(sum(downloads_count)) OVER (PARTITION BY domain_group) AS total
    FROM int_models_tagged
    WHERE author IS NOT NULL
    GROUP BY domain_group, author
)
SELECT domain_group, n AS author_count, total::BIGINT AS total_downloads, sum(x) FILTER (i > n - 5) / total AS top5_share,
    sum(pow(x / total, 2)) AS hhi, sum((2 * i - n - 1) * x) / (n * total) AS gini
FROM authors
GROUP BY domain_group, n, total
