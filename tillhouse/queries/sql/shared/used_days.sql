SELECT snapshot, strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_text,
    day(d)::INT AS day, dayname(d) AS day_text, isodow(d) > 5 AS is_weekend
FROM (SELECT DISTINCT snapshot, order_date::DATE AS d FROM staged_lines)
