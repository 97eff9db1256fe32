SELECT * FROM traced_lines WHERE outcome = 'loaded' AND snapshot = 'current'
