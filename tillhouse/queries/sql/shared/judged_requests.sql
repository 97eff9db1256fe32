-- DuckDB reads the first of repeated JSON fields, so such bodies are tested separately.
WITH documents AS (
    SELECT DISTINCT request_id, received_at,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
    FROM order_requests
), fields AS (
    SELECT *, document ->> 'customer_id' AS customer_text, document ->> 'sku' AS sku_text,
        document ->> 'quantity' AS quantity_text, document ->> 'unit_price' AS price_text,
        $tidy(quantity_text) AS tidy_quantity, $tidy(price_text) AS tidy_price
    FROM documents
), parsed AS (
    SELECT request_id, received_at, document,
        upper($tidy(customer_text)) AS customer_id, upper($tidy(sku_text)) AS sku,
        $number(tidy_quantity) AS quantity, $number(tidy_price) AS unit_price,
        if(json_type(document, 'channel') = 'VARCHAR', document ->> 'channel', NULL) AS channel
    FROM fields
)
SELECT *, quantity::DECIMAL(24, 2) * unit_price AS exact_price, CASE
    WHEN document IS NULL THEN 'malformed'
    WHEN (customer_id SIMILAR TO 'C\d{4,}') IS NOT TRUE THEN 'invalid_customer_id'
    WHEN (sku SIMILAR TO 'SKU\d{4,}') IS NOT TRUE THEN 'invalid_sku'
    WHEN coalesce(quantity, 0) = 0 THEN 'invalid_quantity'
    WHEN coalesce(unit_price, -1) < 0 THEN 'invalid_unit_price'
    WHEN (channel IN (SELECT channel FROM channel_options)) IS NOT TRUE THEN 'invalid_channel'
    WHEN (customer_id IN (SELECT customer_id FROM land_raw_customers)) IS NOT TRUE
        THEN 'unknown_customer'
    WHEN (sku IN (SELECT sku FROM land_raw_products)) IS NOT TRUE THEN 'unknown_sku'
    ELSE 'accepted'
END AS outcome
FROM parsed
