SELECT * EXCLUDE (snapshot) FROM staged_customers WHERE snapshot = 'current'
