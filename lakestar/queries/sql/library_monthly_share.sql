-- uses: monthly_models
WITH totals AS (
    SELECT month_start, year_month, if(trim(library_name, ' ') <> '', lower(trim(library_name, ' ')), 'Unknown') AS library,
        count(*) AS model_count, sum(downloads_count)::BIGINT AS total_downloads
    FROM monthly_models
    GROUP BY ALL
), shares AS (
    SELECT *, total_downloads / sum(total_downloads) OVER (PARTITION BY year_month) AS download_share,
        rank() OVER (PARTITION BY year_month ORDER BY total_downloads DESC)::INT AS download_rank
    FROM totals
)
SELECT s.* EXCLUDE (month_start), p.download_share AS previous_share
FROM shares AS s LEFT JOIN shares AS p ON p.library = s.library AND p.month_start = s.month_start - INTERVAL 1 MONTH
