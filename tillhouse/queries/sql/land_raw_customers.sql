SELECT * EXCLUDE (snapshot) FROM landed_customers WHERE snapshot = 'current'
