SELECT * EXCLUDE (snapshot) FROM cleaned_rule_results
WHERE snapshot = 'current' AND table_name LIKE 'mart.dim%'
