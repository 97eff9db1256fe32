SELECT customer_id, k.customer_key AS stored_key,
    coalesce(
        k.customer_key,
        (SELECT coalesce(max(customer_key), 0) FROM customer_keys)
            + row_number() OVER (PARTITION BY k.customer_key ORDER BY customer_id)
    ) AS customer_key
FROM stage_customers LEFT JOIN customer_keys k USING (customer_id)
