-- uses: activity_by_run
SELECT * EXCLUDE (run_no, domain_group, author_type) FROM activity_by_run WHERE run_no = 3
