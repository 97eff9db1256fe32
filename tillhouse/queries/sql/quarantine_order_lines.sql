SELECT source_system_code, source_position, reject_reason,
    order_id, customer_id, sku, quantity, unit_price, order_date, channel
FROM judged_lines
WHERE snapshot = 'current' AND reject_reason IS NOT NULL
