-- uses: int_models_tagged
SELECT * EXCLUDE (domain_group, popularity_tier, author_type, model_age_days, likes_per_1k_downloads)
FROM int_models_tagged
