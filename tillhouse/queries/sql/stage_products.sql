SELECT * EXCLUDE (snapshot) FROM staged_products WHERE snapshot = 'current'
