SELECT line_no, sku, category, $number(cost) AS cost,
    CASE active WHEN 'True' THEN true WHEN 'False' THEN false END AS active
FROM land_raw_products
