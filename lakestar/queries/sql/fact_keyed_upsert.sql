-- uses: fact_daily_backfill
WITH lines AS (
    SELECT *, try_strptime(regexp_extract(source_file, '^bronze/models/(year=\d{4}/month=\d\d/day=\d\d)/', 1),
        'year=%Y/month=%m/day=%d')::DATE AS activity_date
    FROM typed_documents
    WHERE feed = 'landing' AND model_id IS NOT NULL
), batch AS (
    SELECT model_id, activity_date, author, library_name, downloads_count, likes_count
    FROM lines
    WHERE activity_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, activity_date ORDER BY source_file DESC, line_no DESC) = 1
        AND downloads_count >= 100
)
SELECT batch.*, if(activity_id IS NULL, 'inserted', 'replaced') AS outcome
FROM batch LEFT JOIN fact_daily_backfill USING (model_id, activity_date)
UNION ALL
SELECT model_id, activity_date, author, library_name, downloads_count, likes_count, 'kept'
FROM fact_daily_backfill ANTI JOIN batch USING (model_id, activity_date)
