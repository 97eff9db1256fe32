SELECT
    (SELECT count(*) - count(country) FROM land_raw_customers) AS customer_country_nulls,
    (SELECT count(*) FILTER ($number(cost) < 0) FROM land_raw_products) AS product_negative_costs,
    count(*) FILTER (same_id > 1) AS order_duplicate_ids,
    count(*) - count(price) AS order_missing_unit_price,
    count(*) - count(ordered_at) AS order_invalid_date,
    count(*) FILTER (units <= 0) AS order_negative_quantity
FROM (
    SELECT *, count(order_id) OVER (PARTITION BY order_id) AS same_id
    FROM judged_lines
    WHERE snapshot = 'current' AND source_system_code = 'FILE'
)
