SELECT *, $number(quantity) AS units, $number(unit_price) AS price, $time(order_date) AS ordered_at,
    CASE
        WHEN source_occurrence > 1 THEN 'exact_duplicate'
        WHEN order_id || customer_id || sku || channel IS NULL THEN 'missing_keys'
        WHEN channel NOT IN ('ecommerce', 'retail', 'wholesale', 'export') THEN 'invalid_channel'
        WHEN coalesce(units, 0) = 0 THEN 'invalid_quantity'
        WHEN coalesce(price, -1) < 0 THEN 'invalid_unit_price'
        WHEN ordered_at IS NULL THEN 'invalid_order_date'
    END AS reject_reason
FROM landed_lines
