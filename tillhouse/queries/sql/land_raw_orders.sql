SELECT source_position AS line_no, * EXCLUDE (snapshot, source_system_code, source_position)
FROM landed_lines
WHERE snapshot = 'current' AND source_system_code = 'FILE'
