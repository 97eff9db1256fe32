SELECT table_name, rule,
    row_number() OVER (PARTITION BY table_name, rule ORDER BY line_no)::INT AS sample_rank,
    line_no, value
FROM raw_verdicts
WHERE snapshot = 'current' AND table_name <> 'raw.orders_app_raw' AND NOT passed
QUALIFY sample_rank <= 20
