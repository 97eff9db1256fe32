SELECT * EXCLUDE (snapshot) FROM cleaned_rule_results
WHERE snapshot = 'current' AND table_name IN ('staging.customers_clean', 'staging.products_clean')
