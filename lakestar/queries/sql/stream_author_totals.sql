-- uses: dim_authors
SELECT author_name, total_models, total_downloads, total_likes, max_model_downloads, author_tier FROM dim_authors
