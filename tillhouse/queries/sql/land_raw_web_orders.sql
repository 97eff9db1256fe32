SELECT source_position AS app_order_key, * EXCLUDE (snapshot, source_system_code, source_position)
FROM landed_lines
WHERE source_system_code = 'WEB'
