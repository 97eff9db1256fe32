WITH customers AS (
    SELECT count(customer_id) OVER (PARTITION BY upper(customer_id)) AS alike,
        upper(customer_id) AS id
    FROM land_raw_customers
), products AS (
    SELECT count(sku) OVER (PARTITION BY upper(sku)) AS alike, upper(sku) AS id
    FROM land_raw_products
), lines AS (
    SELECT * FROM judged_lines WHERE snapshot = 'current' AND source_system_code = 'FILE'
), counts(constraint_name, checked_rows, violations) AS (
    SELECT 'customer_primary_key', count(*), count(*) FILTER (alike <> 1) FROM customers
    UNION ALL SELECT 'product_primary_key', count(*), count(*) FILTER (alike <> 1) FROM products
    UNION ALL SELECT 'order_quantity_check', count(*), count(*) FILTER (units = 0) FROM lines
    UNION ALL SELECT 'order_price_check', count(*), count(*) FILTER (price < 0) FROM lines
    UNION ALL
    SELECT 'order_not_null', count(*),
        count(*) - count(order_id || customer_id || sku || channel || units || price || ordered_at)
    FROM lines
    UNION ALL
    SELECT 'order_customer_foreign_key', count(*), count(customer_id) - count(id)
    FROM lines LEFT JOIN (SELECT DISTINCT id FROM customers) ON id = customer_id
    UNION ALL
    SELECT 'order_product_foreign_key', count(*), count(sku) - count(id)
    FROM lines LEFT JOIN (SELECT DISTINCT id FROM products) ON id = sku
)
SELECT *, violations = 0 AS satisfied FROM counts
