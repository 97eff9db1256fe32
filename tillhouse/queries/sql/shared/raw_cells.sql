SELECT 'raw.customers_raw' AS table_name,
    unnest(['customer_id', 'name', 'country', 'segment', 'created_at']) AS column_name,
    unnest([customer_id, name, country, segment, created_at]) AS value
FROM land_raw_customers
UNION ALL
SELECT 'raw.products_raw',
    unnest(['sku', 'category', 'cost', 'active']), unnest([sku, category, cost, active])
FROM land_raw_products
UNION ALL
SELECT if(source_system_code = 'FILE', 'raw.orders_raw', 'raw.orders_app_raw'),
    unnest(['order_id', 'customer_id', 'sku', 'quantity', 'unit_price', 'order_date', 'channel']),
    unnest([order_id, customer_id, sku, quantity, unit_price, order_date, channel])
FROM landed_lines WHERE snapshot = 'current'
