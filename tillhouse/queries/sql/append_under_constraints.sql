WITH stored_members AS (
    SELECT 'mart.dim_customer' AS table_name, customer_id AS id, true AS stored
    FROM staged_customers WHERE snapshot = 'prior'
    UNION ALL SELECT 'mart.dim_product', sku, true FROM staged_products WHERE snapshot = 'prior'
), offered_members AS (
    SELECT 'mart.dim_customer' AS table_name, line_no, upper(customer_id) AS id,
        if(customer_id || name IS NULL, 'not_null', NULL) AS fault
    FROM landed_customers WHERE snapshot = 'current'
    UNION ALL
    SELECT 'mart.dim_product', line_no, upper(sku), if(sku IS NULL, 'not_null', NULL)
    FROM landed_products WHERE snapshot = 'current'
), members AS (
    SELECT table_name, id FROM stored_members
    UNION SELECT table_name, id FROM offered_members WHERE fault IS NULL
), offered AS (
    SELECT table_name, line_no, [id] AS business_key, fault, stored
    FROM offered_members LEFT JOIN stored_members USING (table_name, id)
    UNION ALL
    SELECT 'mart.fact_order_line', l.source_position,
        [l.order_id, l.customer_id, l.sku, ordered_at::VARCHAR, l.channel],
        CASE
            WHEN l.order_id || l.customer_id || l.sku || l.channel IS NULL
                OR units IS NULL OR price IS NULL OR ordered_at IS NULL THEN 'not_null'
            WHEN price < 0 THEN 'check'
            WHEN l.customer_id NOT IN (SELECT id FROM members WHERE table_name = 'mart.dim_customer')
                OR l.sku NOT IN (SELECT id FROM members WHERE table_name = 'mart.dim_product')
                OR l.channel NOT IN (SELECT channel_code FROM used_channels WHERE snapshot = 'prior')
                THEN 'foreign_key'
        END,
        f.order_id IS NOT NULL
    FROM judged_lines l
    LEFT JOIN prior_fact f ON f.order_id = l.order_id AND f.customer_id = l.customer_id
        AND f.sku = l.sku AND f.order_date = ordered_at AND f.channel = l.channel
    WHERE l.snapshot = 'current' AND l.source_system_code = 'FILE'
)
SELECT table_name, line_no, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN stored THEN 'stored_key'
    WHEN line_no > min(line_no) OVER (PARTITION BY table_name, business_key, fault)
        THEN 'repeated_key'
    ELSE 'appended'
END AS outcome
FROM offered
