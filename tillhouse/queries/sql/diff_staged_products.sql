SELECT key[1] AS sku, operation,
    list_filter(
        ['category', 'unit_cost', 'is_active', 'category_imputed', 'cost_sign_corrected'],
        lambda name, i: operation = 'update' AND before[i] IS DISTINCT FROM after[i]
    ) AS changed_columns,
    try_cast(before[2] AS DECIMAL(12, 2)) AS unit_cost_before,
    try_cast(after[2] AS DECIMAL(12, 2)) AS unit_cost_after
FROM warehouse_changes
WHERE table_name = 'staging.products_clean' AND operation <> 'none'
