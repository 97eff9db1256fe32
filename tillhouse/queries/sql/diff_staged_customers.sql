SELECT key[1] AS customer_id, operation,
    list_filter(
        ['customer_name', 'country', 'segment', 'customer_created_at',
            'country_imputed', 'segment_imputed'],
        lambda name, i: operation = 'update' AND before[i] IS DISTINCT FROM after[i]
    ) AS changed_columns,
    before[2] AS country_before, after[2] AS country_after,
    before[3] AS segment_before, after[3] AS segment_after
FROM warehouse_changes
WHERE table_name = 'staging.customers_clean' AND operation <> 'none'
