-- Every row of the twelve tables, reduced to what a load pairs and compares.
SELECT snapshot, 'raw.customers_raw' AS table_name, line_no AS position,
    [$meaning(customer_id)] AS key,
    [$meaning(name), $meaning(country), $meaning(segment), $meaning(created_at)] AS content
FROM landed_customers
UNION ALL
SELECT snapshot, 'raw.products_raw', line_no,
    [$meaning(sku)], [$meaning(category), $meaning(cost), $meaning(active)]
FROM landed_products
UNION ALL
SELECT snapshot, if(source_system_code = 'FILE', 'raw.orders_raw', 'raw.orders_app_raw'),
    source_position,
    [$meaning(order_id), $meaning(customer_id), $meaning(sku), $meaning(order_date),
        $meaning(channel), source_occurrence::VARCHAR],
    [$meaning(quantity), $meaning(unit_price)]
FROM landed_lines
UNION ALL
SELECT snapshot, 'staging.customers_clean', 0, [customer_id],
    [customer_name, country, segment, customer_created_at::VARCHAR,
        country_imputed::VARCHAR, segment_imputed::VARCHAR]
FROM staged_customers
UNION ALL
SELECT snapshot, 'staging.products_clean', 0, [sku],
    [category, unit_cost::VARCHAR, is_active::VARCHAR,
        category_imputed::VARCHAR, cost_sign_corrected::VARCHAR]
FROM staged_products
UNION ALL
SELECT snapshot, 'staging.orders_clean', source_position,
    [order_id, customer_id, sku, order_date::VARCHAR, channel, source_system_code],
    [quantity::VARCHAR, unit_price::VARCHAR]
FROM staged_lines
UNION ALL
SELECT snapshot, 'mart.dim_customer', 0, [customer_id],
    [customer_name, country, segment, customer_created_at::VARCHAR]
FROM staged_customers
UNION ALL
SELECT snapshot, 'mart.dim_product', 0, [sku], [category, is_active::VARCHAR] FROM staged_products
UNION ALL
SELECT DISTINCT snapshot, 'mart.dim_channel', 0, [channel], []::VARCHAR[] FROM staged_lines
UNION ALL
SELECT DISTINCT snapshot, 'mart.dim_date', 0, [strftime(order_date, '%Y%m%d')::INT::VARCHAR],
    []::VARCHAR[]
FROM staged_lines
UNION ALL
SELECT snapshot, 'mart.fact_order_line', 0,
    [order_id, customer_id, sku, order_date::VARCHAR, channel],
    [quantity, unit_price, unit_cost, total_price, total_cost]::VARCHAR[]
FROM traced_lines WHERE outcome = 'loaded'
