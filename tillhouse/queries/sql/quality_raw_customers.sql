SELECT * EXCLUDE (snapshot) FROM raw_rule_results
WHERE snapshot = 'current' AND table_name = 'raw.customers_raw'
