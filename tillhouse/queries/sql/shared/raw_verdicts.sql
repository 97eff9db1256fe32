-- Each raw row under each of its rules; passed is null where the rule skips the row.
SELECT snapshot, 'raw.customers_raw' AS table_name, line_no, v.*
FROM landed_customers, LATERAL (VALUES
    ('customer_id is not null', customer_id, customer_id IS NOT NULL),
    ('customer_id matches C####', customer_id, customer_id SIMILAR TO 'C\d{4,}'),
    ('name is not null', name, name IS NOT NULL),
    ('country is not null', country, country IS NOT NULL),
    ('segment is valid', segment,
        segment IN ('Wholesale', 'Corporate', 'Distributor', 'E-commerce', 'Retail')),
    ('created_at is valid datetime', created_at, $time(created_at) IS NOT NULL),
    ('created_at is not in the future', created_at, $time(created_at) <= TIMESTAMP '2025-07-01')
) v(rule, value, passed)
UNION ALL
SELECT snapshot, 'raw.products_raw', line_no, v.*
FROM landed_products, LATERAL (VALUES
    ('sku is not null', sku, sku IS NOT NULL),
    ('sku matches SKU####', sku, sku SIMILAR TO 'SKU\d{4,}'),
    ('category is not null', category, category IS NOT NULL),
    ('cost is numeric', cost, $number(cost) IS NOT NULL),
    ('cost is non-negative', cost, $number(cost) >= 0),
    ('active contains booleans', active, coalesce(lower(active) IN ('true', 'false'), false))
) v(rule, value, passed)
UNION ALL
SELECT snapshot, if(source_system_code = 'FILE', 'raw.orders_raw', 'raw.orders_app_raw'),
    source_position, v.*
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY snapshot, source_system_code, source_occurrence,
            order_id, customer_id, sku, quantity, unit_price, order_date, channel
    ) AS alike
    FROM judged_lines
), LATERAL (VALUES
    ('order_id is not null', order_id, order_id IS NOT NULL),
    ('order_id matches O######', order_id, order_id SIMILAR TO 'O\d{6,}'),
    ('customer_id matches C####', customer_id, customer_id SIMILAR TO 'C\d{4,}'),
    ('sku matches SKU####', sku, sku SIMILAR TO 'SKU\d{4,}'),
    ('quantity is numeric', quantity, units IS NOT NULL),
    ('unit_price is numeric', unit_price, price IS NOT NULL),
    ('order_date is valid datetime', order_date, ordered_at IS NOT NULL),
    ('channel is valid', channel, channel IN ('ecommerce', 'retail', 'wholesale', 'export')),
    ('source row key is unique', NULL, alike = 1)
) v(rule, value, passed)
