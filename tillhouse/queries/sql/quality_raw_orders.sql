SELECT * EXCLUDE (snapshot) FROM raw_rule_results
WHERE snapshot = 'current' AND table_name IN ('raw.orders_raw', 'raw.orders_app_raw')
