SELECT * FROM (VALUES (1, DATE '2025-01-01'), (2, DATE '2025-02-01'), (3, DATE '2025-03-01')) AS runs(run_no, run_date)
