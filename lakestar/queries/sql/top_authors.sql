-- uses: dim_authors
WITH flagships AS (
    SELECT author AS author_name, first(model_id ORDER BY downloads_count DESC, model_id) AS flagship_model_id
    FROM int_models_tagged
    GROUP BY author
)
SELECT author_name, row_number() OVER (ORDER BY total_downloads DESC, author_name)::INT AS list_position, author_type,
    author_tier, total_models, total_downloads,
    total_downloads / (SELECT sum(downloads_count) FROM int_models_tagged) AS download_share,
    flagship_model_id, max_model_downloads / total_downloads AS flagship_share
FROM dim_authors JOIN flagships USING (author_name)
QUALIFY list_position <= 100
