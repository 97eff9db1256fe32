WITH calendar AS (
    SELECT unnest(
        generate_series(min(order_date::DATE), max(order_date::DATE), INTERVAL 1 DAY)
    )::DATE AS full_date
    FROM current_fact
)
SELECT full_date, count(order_id) AS line_count, $total(total_price) AS total_sales,
    sum(total_sales) OVER (PARTITION BY last_day(full_date) ORDER BY full_date)::DECIMAL(24, 2)
        AS month_to_date_sales
FROM calendar LEFT JOIN current_fact ON order_date::DATE = full_date
GROUP BY full_date
