WITH cells AS (
    SELECT min(line_no) AS line_no, $present(o.order_id) AS order_id,
        $present(o.customer_id) AS customer_id, $present(o.sku) AS sku,
        $present(o.quantity) AS quantity, $present(o.unit_price) AS unit_price,
        $present(o.order_date) AS order_date, $present(o.channel) AS channel
    FROM orders_file o
    GROUP BY ALL
), costs AS (
    SELECT sku, abs(cost) AS unit_cost, true AS known FROM full_refresh_products
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY line_no DESC) = 1
), typed AS (
    SELECT *, $tidy(quantity) AS q, $tidy(unit_price) AS p, $tidy(order_date) AS d,
        $number(q)::DECIMAL(24, 2) AS units, $number(p) AS price, $time(d) AS ordered_at,
        units * price AS exact_price, units * unit_cost AS exact_cost
    FROM cells LEFT JOIN costs USING (sku)
), judged AS (
    SELECT *, CASE
        WHEN price IS NULL THEN 'invalid_unit_price'
        WHEN ordered_at IS NULL THEN 'invalid_order_date'
        WHEN (channel IS NOT NULL AND known AND customer_id IN (
            SELECT customer_id FROM full_refresh_customers WHERE status = 'loaded'
        )) IS NOT TRUE THEN 'unresolved'
        WHEN order_id IS NULL OR units IS NULL OR price < 0 THEN 'constraint'
        ELSE 'loaded'
    END AS status
    FROM typed
)
SELECT line_no, status, row_number() OVER (ORDER BY line_no) AS order_line_key,
    strftime(ordered_at, '%Y%m%d')::INT AS order_date_key, units < 0 AS is_return,
    $cents(exact_price) AS total_price, $cents(exact_cost) AS total_cost
FROM judged WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_no, status FROM judged WHERE status <> 'loaded'
