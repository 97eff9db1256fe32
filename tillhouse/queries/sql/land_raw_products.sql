SELECT * EXCLUDE (snapshot) FROM landed_products WHERE snapshot = 'current'
