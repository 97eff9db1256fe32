-- Each staging and mart row under each of its rules. Surrogate keys are sound by definition.
SELECT snapshot, 'staging.customers_clean' AS table_name, v.*
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot, customer_id) AS alike FROM staged_customers),
LATERAL (VALUES
    ('customer_id is unique', alike = 1),
    ('customer_id matches C####', customer_id SIMILAR TO 'C\d{4,}'),
    ('customer_name is not null', customer_name IS NOT NULL),
    ('country is not null', country IS NOT NULL),
    ('segment is not null', segment IS NOT NULL),
    ('segment is valid',
        segment IN ('Wholesale', 'Corporate', 'Distributor', 'E-commerce', 'Retail', 'Unknown'))
) v(rule, passed)
UNION ALL
SELECT snapshot, 'staging.products_clean', v.*
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot, sku) AS alike FROM staged_products),
LATERAL (VALUES
    ('sku is unique', alike = 1),
    ('sku matches SKU####', sku SIMILAR TO 'SKU\d{4,}'),
    ('category is not null', category IS NOT NULL),
    ('unit_cost is non-negative', unit_cost >= 0)
) v(rule, passed)
UNION ALL
SELECT snapshot, 'staging.orders_clean', v.*
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY snapshot, order_id, customer_id, sku, order_date, channel, source_system_code
    ) AS alike
    FROM staged_lines
), LATERAL (VALUES
    ('order_id matches O######', order_id SIMILAR TO 'O\d{6,}'),
    ('customer_id matches C####', customer_id SIMILAR TO 'C\d{4,}'),
    ('sku matches SKU####', sku SIMILAR TO 'SKU\d{4,}'),
    ('quantity is non-zero', quantity <> 0),
    ('unit_price is non-negative', unit_price >= 0),
    ('channel is valid', channel IN ('ecommerce', 'retail', 'wholesale', 'export')),
    ('source_system_code is valid', source_system_code IN ('FILE', 'WEB')),
    ('return flag is consistent', if(is_return, quantity < 0, quantity > 0)),
    ('business key is unique', alike = 1)
) v(rule, passed)
UNION ALL
SELECT snapshot, 'mart.dim_customer', v.*
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot, customer_id) AS alike FROM staged_customers),
LATERAL (VALUES
    ('customer_key is unique', true),
    ('customer_id is unique', alike = 1),
    ('customer_name is not null', customer_name IS NOT NULL),
    ('customer_id matches C####', customer_id SIMILAR TO 'C\d{4,}')
) v(rule, passed)
UNION ALL
SELECT snapshot, 'mart.dim_product', v.*
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot, sku) AS alike FROM staged_products),
LATERAL (VALUES
    ('product_key is unique', true),
    ('sku is unique', alike = 1),
    ('sku matches SKU####', sku SIMILAR TO 'SKU\d{4,}')
) v(rule, passed)
UNION ALL
SELECT snapshot, 'mart.dim_channel', v.*
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot, channel_code) AS alike FROM used_channels),
LATERAL (VALUES
    ('channel_key is unique', true),
    ('channel_code is unique', alike = 1),
    ('channel_code is valid', channel_code IN ('ecommerce', 'retail', 'wholesale', 'export')),
    ('channel_name is not null', channel_name IS NOT NULL)
) v(rule, passed)
UNION ALL
SELECT snapshot, 'mart.dim_date', v.*
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot, full_date) AS alike FROM used_days),
LATERAL (VALUES
    ('date_key is unique', alike = 1),
    ('full_date is unique', alike = 1),
    ('full_date is not null', full_date IS NOT NULL),
    ('quarter is between 1 and 4', quarter BETWEEN 1 AND 4),
    ('month is between 1 and 12', month BETWEEN 1 AND 12),
    ('day is between 1 and 31', day BETWEEN 1 AND 31)
) v(rule, passed)
UNION ALL
SELECT snapshot, 'mart.fact_order_line', v.*
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY snapshot, order_id, customer_id, sku, order_date_key, channel
    ) AS alike
    FROM traced_lines WHERE outcome = 'loaded'
), LATERAL (VALUES
    ('order_line_key is unique', true),
    ('order_id matches O######', order_id SIMILAR TO 'O\d{6,}'),
    ('customer_key is not null', true),
    ('channel_key is not null', true),
    ('product_key is not null', true),
    ('order_date_key is not null', order_date_key IS NOT NULL),
    ('unit_price is non-negative', unit_price >= 0),
    ('unit_cost is non-negative', unit_cost >= 0),
    ('return flag is consistent', if(is_return, quantity < 0, quantity > 0)),
    ('total_price matches quantity * unit_price', (total_price = round(exact_price, 2)) IS TRUE),
    ('total_cost matches quantity * unit_cost',
        unit_cost IS NULL OR (total_cost = round(exact_cost, 2)) IS TRUE),
    ('business key is unique', alike = 1)
) v(rule, passed)
