-- uses: stored_activity
SELECT * EXCLUDE (run_no, domain_group, author_type) FROM stored_activity
