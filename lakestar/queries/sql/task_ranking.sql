-- uses: dim_tasks
WITH engagement AS (
    SELECT pipeline_tag, quantile_cont(likes_per_1k_downloads, 0.5) AS median_engagement,
        quantile_cont(likes_per_1k_downloads, 0.9) AS p90_engagement
    FROM int_models_tagged
    GROUP BY ALL
)
SELECT pipeline_tag, task_display_name, domain_group, model_count, total_downloads,
    rank() OVER (ORDER BY total_downloads DESC)::INT AS overall_rank,
    rank() OVER (PARTITION BY domain_group ORDER BY total_downloads DESC)::INT AS domain_rank,
    total_downloads / sum(total_downloads) OVER (PARTITION BY domain_group) AS domain_share,
    median_engagement, p90_engagement
FROM dim_tasks JOIN engagement USING (pipeline_tag)
