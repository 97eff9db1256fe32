WITH delivered AS (
    SELECT 'prior' AS snapshot, 'FILE' AS source_system_code, * FROM orders_prior
    UNION ALL SELECT 'current', 'FILE', * FROM orders_file
    UNION ALL
    SELECT 'current', 'WEB', app_order_key, order_id, customer_id, sku,
        regexp_replace(quantity::VARCHAR, '\.00$|0$', ''),
        regexp_replace(unit_price::VARCHAR, '\.00$|0$', ''), order_date, channel
    FROM web_orders
), normalised AS (
    SELECT snapshot, source_system_code, line_no AS source_position,
        upper($tidy(order_id)) AS order_id, upper($tidy(customer_id)) AS customer_id,
        upper($tidy(sku)) AS sku, $tidy(quantity) AS quantity, $tidy(unit_price) AS unit_price,
        $tidy(order_date) AS order_date, lower($tidy(channel)) AS channel
    FROM delivered
)
SELECT *, row_number() OVER (
    PARTITION BY snapshot, source_system_code,
        order_id, customer_id, sku, quantity, unit_price, order_date, channel
    ORDER BY source_position
)::INT AS source_occurrence
FROM normalised
