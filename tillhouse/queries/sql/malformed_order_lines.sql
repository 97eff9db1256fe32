SELECT line_no, file_name, line_text
FROM order_csv_lines JOIN read_order_csv USING (line_no, file_name)
WHERE malformed
