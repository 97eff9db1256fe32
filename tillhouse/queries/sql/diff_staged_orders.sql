SELECT operation, key[1] AS order_id, key[2] AS customer_id, key[3] AS sku,
    key[4]::TIMESTAMP AS order_date, key[5] AS channel, key[6] AS source_system_code,
    position_before, position_after,
    before[1]::DECIMAL(12, 2) AS quantity_before, after[1]::DECIMAL(12, 2) AS quantity_after,
    before[2]::DECIMAL(12, 2) AS unit_price_before, after[2]::DECIMAL(12, 2) AS unit_price_after
FROM warehouse_changes
WHERE table_name = 'staging.orders_clean' AND operation <> 'none'
