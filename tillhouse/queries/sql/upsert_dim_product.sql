SELECT key[1] AS sku, replace(operation, 'delete', 'retained') AS operation,
    latest[1] AS category, latest[2]::BOOLEAN AS is_active
FROM warehouse_changes
WHERE table_name = 'mart.dim_product'
