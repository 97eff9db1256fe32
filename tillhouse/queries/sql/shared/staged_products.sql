SELECT snapshot, upper(p.sku) AS sku, coalesce(p.category, 'Unknown') AS category,
    abs($number(cost)) AS unit_cost,
    CASE
        WHEN lower(active) IN ('true', 't', '1', 'yes', 'y') THEN true
        WHEN lower(active) IN ('false', 'f', '0', 'no', 'n') THEN false
    END AS is_active,
    p.category IS NULL AS category_imputed,
    coalesce($number(cost) < 0, false) AS cost_sign_corrected
FROM landed_products p
WHERE p.sku IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot, upper(p.sku)
    ORDER BY (unit_cost IS NULL)::INT + (is_active IS NULL)::INT, unit_cost DESC NULLS LAST, line_no
) = 1
