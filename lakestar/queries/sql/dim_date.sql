SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
    month(d)::INT AS month, monthname(d) AS month_name, day(d)::INT AS day_of_month, dayofweek(d)::INT AS day_of_week,
    strftime(d, '%a') AS day_name_short, week(d)::INT AS week_of_year, isodow(d) <= 5 AS is_weekday,
    strftime(d, '%Y-%m') AS year_month, format('Q{}-{}', quarter(d), year(d)) AS quarter_label
FROM (SELECT DATE '2020-01-01' + n::INT AS d FROM range(10000) AS numbers(n))
WHERE d <= (SELECT coalesce(max(ingested_at)::DATE + 1, DATE '2025-03-01') FROM raw_models)
