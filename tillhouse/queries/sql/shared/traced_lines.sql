-- Every staged line with its members, its totals and what becomes of it.
WITH joined AS (
    SELECT l.*, c.customer_name, c.country, p.category, p.unit_cost,
        quantity::DECIMAL(24, 2) * unit_price AS exact_price,
        quantity::DECIMAL(24, 2) * unit_cost AS exact_cost,
        row_number() OVER (
            PARTITION BY l.snapshot, order_id, l.customer_id, l.sku, order_date, channel
            ORDER BY source_system_code DESC, source_position
        ) AS turn
    FROM staged_lines l
    LEFT JOIN staged_customers c USING (snapshot, customer_id)
    LEFT JOIN staged_products p USING (snapshot, sku)
)
SELECT *, $cents(exact_price) AS total_price, $cents(exact_cost) AS total_cost,
    total_price - total_cost AS margin,
    strftime(order_date, '%Y-%m') AS month, strftime(order_date, '%Y%m%d')::INT AS order_date_key,
    CASE
        WHEN turn > 1 THEN 'superseded'
        WHEN country IS NULL OR category IS NULL THEN 'unresolved'
        ELSE 'loaded'
    END AS outcome
FROM joined
