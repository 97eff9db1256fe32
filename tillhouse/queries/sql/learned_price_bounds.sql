WITH quartiles AS (
    SELECT sku, list(unit_price ORDER BY unit_price) AS prices,
        prices[ceil(count(*) / 4)::INT] AS q1, prices[ceil(3 * count(*) / 4)::INT] AS q3
    FROM staged_lines
    WHERE snapshot = 'prior'
    GROUP BY sku
    HAVING count(*) >= 20
)
SELECT source_system_code, source_position, sku, unit_price,
    (q1 - 3 * (q3 - q1))::DECIMAL(14, 2) AS lower_bound,
    (q3 + 3 * (q3 - q1))::DECIMAL(14, 2) AS upper_bound
FROM stage_orders JOIN quartiles USING (sku)
WHERE unit_price NOT BETWEEN lower_bound AND upper_bound
