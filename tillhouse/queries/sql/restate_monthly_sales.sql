WITH pairs AS (
    SELECT month, channel, b.total_price AS old_price, a.total_price AS new_price,
        b.margin AS old_margin, a.margin AS new_margin,
        b.turn IS NULL AS is_new, a.turn IS NULL AS is_gone,
        [b.quantity, b.unit_price, b.unit_cost]
            IS DISTINCT FROM [a.quantity, a.unit_price, a.unit_cost] AS differs
    FROM prior_fact b
    FULL JOIN current_fact a USING (order_id, customer_id, sku, order_date, channel, month)
)
SELECT month, channel, count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (differs AND NOT is_new AND NOT is_gone) AS updated,
    count(*) FILTER (is_gone) AS deleted,
    $total(old_price) AS sales_before, $total(new_price) AS sales_after,
    $total(old_margin) AS margin_before, $total(new_margin) AS margin_after
FROM pairs
GROUP BY ALL
HAVING bool_or(differs)
