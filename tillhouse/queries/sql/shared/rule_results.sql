SELECT * FROM raw_rule_results UNION ALL SELECT * FROM cleaned_rule_results
