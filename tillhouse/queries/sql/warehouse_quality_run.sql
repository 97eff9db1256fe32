SELECT * EXCLUDE (snapshot) FROM rule_results WHERE snapshot = 'current'
