-- uses: fact_incremental, dim_date, dim_tasks, dim_authors
WITH counted AS (
    SELECT *, date_trunc('month', full_date) AS month_start
    FROM fact_incremental JOIN dim_date ON date_key = activity_date_key
    QUALIFY row_number() OVER (PARTITION BY model_id, year_month ORDER BY ingested_at DESC) = 1
), totals AS (
    SELECT month_start, year_month, coalesce(dim_tasks.domain_group, 'Other') AS domain_group,
        coalesce(dim_authors.author_type, 'Community') AS author_type, count(*) AS model_count,
        sum(downloads_count)::BIGINT AS total_downloads, sum(likes_count)::BIGINT AS total_likes
    FROM counted LEFT JOIN dim_tasks USING (task_key) LEFT JOIN dim_authors USING (author_key)
    GROUP BY ALL
)
SELECT t.* EXCLUDE (month_start), p.total_downloads AS previous_downloads,
    (t.total_downloads - p.total_downloads) / p.total_downloads AS growth
FROM totals AS t
LEFT JOIN totals AS p
    ON p.domain_group = t.domain_group AND p.author_type = t.author_type AND p.month_start = t.month_start - INTERVAL 1 MONTH
