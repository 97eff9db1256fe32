SELECT table_name, count(key) AS row_count,
    CASE table_name
        WHEN 'raw.customers_raw' THEN count(key)
            - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM land_raw_customers))
        WHEN 'raw.products_raw' THEN count(key)
            - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM land_raw_products))
        ELSE 0
    END AS duplicate_rows,
    coalesce(sum(len(key || content) - list_count(key || content)), 0)::BIGINT AS missing_cells
FROM warehouse_tables
LEFT JOIN (SELECT * FROM warehouse_rows WHERE snapshot = 'current') USING (table_name)
GROUP BY table_name
