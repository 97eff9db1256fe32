SELECT key[1] AS order_id, key[2] AS customer_id, key[3] AS sku, key[4]::TIMESTAMP AS order_date,
    key[5] AS channel, operation, latest[1]::DECIMAL(12, 2) AS quantity,
    latest[2]::DECIMAL(12, 2) AS unit_price, latest[3]::DECIMAL(12, 2) AS unit_cost,
    latest[4]::DECIMAL(14, 2) AS total_price, latest[5]::DECIMAL(14, 2) AS total_cost
FROM warehouse_changes
WHERE table_name = 'mart.fact_order_line'
