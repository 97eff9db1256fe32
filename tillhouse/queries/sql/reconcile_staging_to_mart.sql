SELECT month, source_system_code, outcome, count(*) AS line_count, $total(total_price) AS amount
FROM traced_lines
WHERE snapshot = 'current'
GROUP BY ALL
