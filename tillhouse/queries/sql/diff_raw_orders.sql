SELECT operation, position_before AS prior_line_no, position_after AS current_line_no,
    order_id, customer_id, sku, quantity, unit_price, order_date, channel, source_occurrence
FROM warehouse_changes JOIN landed_lines
    ON source_position = coalesce(position_after, position_before)
    AND snapshot = if(operation = 'delete', 'prior', 'current')
WHERE table_name = 'raw.orders_raw' AND source_system_code = 'FILE' AND operation <> 'none'
