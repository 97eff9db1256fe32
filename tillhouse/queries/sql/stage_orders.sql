SELECT * EXCLUDE (snapshot) FROM staged_lines WHERE snapshot = 'current'
