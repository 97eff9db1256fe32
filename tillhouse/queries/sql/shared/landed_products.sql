SELECT snapshot, line_no, $tidy(sku) AS sku, $tidy(category) AS category,
    $tidy(cost) AS cost, $tidy(active) AS active
FROM (
    SELECT 'prior' AS snapshot, * FROM products_prior
    UNION ALL SELECT 'current', * FROM products_file
)
