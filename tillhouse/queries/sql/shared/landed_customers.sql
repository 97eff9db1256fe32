SELECT snapshot, line_no, $tidy(customer_id) AS customer_id, $tidy(name) AS name,
    $tidy(country) AS country, $tidy(segment) AS segment, $tidy(created_at) AS created_at
FROM (
    SELECT 'prior' AS snapshot, * FROM customers_prior
    UNION ALL SELECT 'current', * FROM customers_file
)
