SELECT table_name, column_name, count(t) AS value_count, count(*) - count(t) AS missing_count,
    min(t) AS min_value, max(t) AS max_value, count(DISTINCT t::DATE) AS distinct_days
FROM (
    SELECT 'staging.customers_clean', 'customer_created_at', customer_created_at
    FROM stage_customers
    UNION ALL SELECT 'staging.orders_clean', 'order_date', order_date FROM stage_orders
) times(table_name, column_name, t)
GROUP BY ALL
