-- uses: stg_models
SELECT * FROM stg_models
