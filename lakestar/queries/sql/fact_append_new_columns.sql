-- uses: stored_activity
SELECT activity_id, run_no, model_id, ingested_at, downloads_count, if(run_no < 3, library_name, NULL) AS library_name,
    if(run_no >= 2, domain_group, NULL) AS domain_group, if(run_no = 3, author_type, NULL) AS author_type
FROM stored_activity
