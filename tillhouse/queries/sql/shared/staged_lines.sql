SELECT snapshot, source_system_code, source_position, order_id, customer_id, sku,
    units AS quantity, units < 0 AS is_return, price AS unit_price,
    ordered_at AS order_date, channel
FROM judged_lines
WHERE reject_reason IS NULL
