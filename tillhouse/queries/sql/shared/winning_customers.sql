SELECT snapshot, upper(c.customer_id) AS customer_id, name AS customer_name,
    coalesce(c.country, 'Unknown') AS country, coalesce(c.segment, 'Unknown') AS segment,
    $time(created_at) AS customer_created_at,
    c.country IS NULL AS country_imputed, c.segment IS NULL AS segment_imputed
FROM landed_customers c
QUALIFY row_number() OVER (
    PARTITION BY snapshot, upper(c.customer_id)
    ORDER BY (name IS NULL)::INT + (customer_created_at IS NULL)::INT,
        customer_created_at DESC NULLS LAST, line_no
) = 1
