SELECT * EXCLUDE (snapshot) FROM used_days WHERE snapshot = 'current'
