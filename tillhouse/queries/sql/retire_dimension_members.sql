WITH retired AS (
    SELECT replace(table_name, 'mart.dim_', '') AS dimension, key[1] AS natural_key
    FROM warehouse_changes
    WHERE table_name LIKE 'mart.dim%' AND operation = 'delete'
), links AS (
    SELECT unnest(['customer', 'product', 'channel', 'date']) AS dimension,
        unnest([customer_id, sku, channel, order_date_key::VARCHAR]) AS natural_key,
        order_id, total_price
    FROM prior_fact
)
SELECT dimension, natural_key, count(order_id) AS removed_fact_lines,
    $total(total_price) AS removed_sales
FROM retired LEFT JOIN links USING (dimension, natural_key)
GROUP BY ALL
