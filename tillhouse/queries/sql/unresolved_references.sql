SELECT dimension, natural_key,
    row_number() OVER (PARTITION BY dimension ORDER BY natural_key) AS key_rank,
    count(*) AS line_count, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (
    SELECT 'customer' AS dimension, customer_id AS natural_key, order_date
    FROM stage_orders ANTI JOIN stage_customers USING (customer_id)
    UNION ALL
    SELECT 'product', sku, order_date FROM stage_orders ANTI JOIN stage_products USING (sku)
)
GROUP BY dimension, natural_key
