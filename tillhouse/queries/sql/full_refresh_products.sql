WITH cells AS (
    SELECT line_no, $present(sku) AS sku, $present(category) AS category, $tidy(cost) AS cost_text,
        CASE active WHEN 'True' THEN true WHEN 'False' THEN false END AS is_active
    FROM products_file
), judged AS (
    SELECT *, CASE
        WHEN sku IS NULL THEN 'missing_required'
        WHEN row_number() OVER (PARTITION BY sku ORDER BY line_no) > 1 THEN 'duplicate_id'
        ELSE 'loaded'
    END AS status
    FROM cells
)
SELECT line_no, status,
    if(status = 'loaded', row_number() OVER (PARTITION BY status ORDER BY line_no), NULL)
        AS product_key,
    sku, category, $number(cost_text) AS cost, is_active
FROM judged
