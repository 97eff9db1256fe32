SELECT operation, position_before AS prior_line_no, position_after AS current_line_no,
    sku, category, cost, active
FROM warehouse_changes JOIN landed_products
    ON line_no = coalesce(position_after, position_before)
    AND snapshot = if(operation = 'delete', 'prior', 'current')
WHERE table_name = 'raw.products_raw' AND operation <> 'none'
