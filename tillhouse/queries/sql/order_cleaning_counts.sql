SELECT source_system_code, count(source_position) AS rows_in,
    count(*) FILTER (reject_reason = 'exact_duplicate') AS exact_duplicates_removed,
    count(*) FILTER (reject_reason = 'missing_keys') AS dropped_missing_keys,
    count(*) FILTER (reject_reason = 'invalid_channel') AS dropped_invalid_channel,
    count(*) FILTER (reject_reason = 'invalid_quantity') AS dropped_invalid_quantity,
    count(*) FILTER (reject_reason = 'invalid_unit_price') AS dropped_invalid_unit_price,
    count(*) FILTER (reject_reason = 'invalid_order_date') AS dropped_invalid_order_date,
    count(source_position) FILTER (reject_reason IS NULL) AS rows_out,
    count(*) FILTER (reject_reason IS NULL AND units < 0) AS return_rows
FROM (VALUES ('FILE'), ('WEB')) sources(source_system_code)
LEFT JOIN (SELECT * FROM judged_lines WHERE snapshot = 'current') USING (source_system_code)
GROUP BY source_system_code
