SELECT order_id, customer_id, sku, order_date, channel, source_system_code,
    count(*) AS line_count, min(source_position) AS first_position,
    min(quantity) AS min_quantity, max(quantity) AS max_quantity,
    min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
    count(DISTINCT (quantity, unit_price)) > 1 AS values_differ
FROM stage_orders
GROUP BY ALL
HAVING count(*) > 1
