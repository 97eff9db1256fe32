SELECT unnest(['quantity', 'unit_price', 'unit_cost', 'total_price', 'total_cost']) AS column_name,
    unnest([quantity, unit_price, unit_cost, total_price, total_cost]) AS value
FROM current_fact
