SELECT sku, p.unit_cost, count(order_id) AS fact_lines,
    $total(quantity) AS units, $total(f.total_cost) AS total_cost
FROM stage_products p LEFT JOIN current_fact f USING (sku)
WHERE cost_sign_corrected
GROUP BY sku, p.unit_cost
