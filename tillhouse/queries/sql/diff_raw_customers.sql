SELECT operation, position_before AS prior_line_no, position_after AS current_line_no,
    customer_id, name, country, segment, created_at
FROM warehouse_changes JOIN landed_customers
    ON line_no = coalesce(position_after, position_before)
    AND snapshot = if(operation = 'delete', 'prior', 'current')
WHERE table_name = 'raw.customers_raw' AND operation <> 'none'
