SELECT key[1] AS customer_id, operation, latest[1] AS customer_name, latest[2] AS country,
    latest[3] AS segment, latest[4]::TIMESTAMP AS customer_created_at
FROM warehouse_changes
WHERE table_name = 'mart.dim_customer'
