SELECT table_name, rule,
    b.unexpected_count AS unexpected_before, a.unexpected_count AS unexpected_after,
    b.unexpected_percent AS percent_before, a.unexpected_percent AS percent_after,
    CASE
        WHEN percent_after > percent_before THEN 'worse'
        WHEN percent_after < percent_before THEN 'better'
        WHEN percent_after = percent_before THEN 'same'
        ELSE 'unknown'
    END AS trend
FROM (SELECT * FROM raw_rule_results WHERE snapshot = 'prior') b
FULL JOIN (SELECT * FROM raw_rule_results WHERE snapshot = 'current') a USING (table_name, rule)
WHERE table_name <> 'raw.orders_app_raw'
