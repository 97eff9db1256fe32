WITH cells AS (
    SELECT line_no, $present(customer_id) AS customer_id, $present(name) AS customer_name,
        coalesce($present(country), 'Unknown') AS country, $present(segment) AS segment,
        $tidy(created_at) AS created
    FROM customers_file
), judged AS (
    SELECT *, CASE
        WHEN customer_id IS NULL OR customer_name IS NULL THEN 'missing_required'
        WHEN count(customer_name) OVER (PARTITION BY customer_id ORDER BY line_no) > 1
            THEN 'duplicate_id'
        ELSE 'loaded'
    END AS status
    FROM cells
)
SELECT line_no, status,
    if(status = 'loaded', row_number() OVER (PARTITION BY status ORDER BY line_no), NULL)
        AS customer_key,
    customer_id, customer_name, country, segment, $time(created) AS customer_created_at
FROM judged
