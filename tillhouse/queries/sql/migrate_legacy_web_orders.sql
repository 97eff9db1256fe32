SELECT * EXCLUDE (created_at, ingested_at, filled),
    row_number() OVER (
        PARTITION BY order_id, customer_id, sku, quantity, unit_price, order_date, channel
        ORDER BY filled, row_no
    )::INT AS source_occurrence,
    filled AS ingested_at
FROM (
    SELECT *, coalesce(ingested_at, created_at, TIMESTAMP '2025-07-01') AS filled
    FROM web_orders_legacy
)
