WITH file AS (SELECT * FROM stage_orders WHERE source_system_code = 'FILE')
SELECT w.source_position AS app_order_key, order_id,
    CASE
        WHEN f.source_position IS NOT NULL
            THEN if(w.quantity = f.quantity AND w.unit_price = f.unit_price, 'same', 'different')
        WHEN order_id IN (SELECT order_id FROM file) THEN 'id_reused'
        ELSE 'web_only'
    END AS status,
    w.quantity AS web_quantity, w.unit_price AS web_unit_price,
    f.source_position AS file_line_no, f.quantity AS file_quantity, f.unit_price AS file_unit_price
FROM stage_orders w LEFT JOIN file f USING (order_id, customer_id, sku, order_date, channel)
WHERE w.source_system_code = 'WEB'
QUALIFY row_number() OVER (PARTITION BY w.source_position ORDER BY f.source_position) = 1
