SELECT count(*) AS staged_rows, count(*) FILTER (turn = 1) AS candidate_rows,
    count(*) FILTER (turn = 1 AND country IS NULL) AS missing_customer_refs,
    count(*) FILTER (turn = 1 AND category IS NULL) AS missing_product_refs,
    count(*) FILTER (turn = 1 AND channel_code IS NULL) AS missing_channel_refs,
    count(*) FILTER (outcome = 'unresolved') AS dropped_rows,
    count(*) FILTER (outcome = 'loaded') AS fact_rows
FROM traced_lines LEFT JOIN build_dim_channel ON channel = channel_code
WHERE snapshot = 'current'
