WITH texts AS (
    SELECT line_no, file_name, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        if(is_header, regexp_replace(line_text, '^\x{feff}', ''), line_text) || ',' AS text
    FROM order_csv_lines
), split AS (
    SELECT *, regexp_full_match(text, '(("([^"]|"")*"|[^",][^,]*|),)*') AS sound,
        list_transform(
            regexp_extract_all(text, '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
            lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        ) AS quoted_or_not,
        list_transform(quoted_or_not, lambda f: $present(f)) AS fields
    FROM texts
), records AS (
    SELECT r.line_no, file_name, h.quoted_or_not AS names,
        NOT (r.sound AND h.sound) OR len(r.fields) > len(h.fields) AS malformed,
        if(malformed, NULL, r.fields) AS cells
    FROM split r JOIN split h USING (file_name)
    WHERE h.is_header AND NOT r.is_header AND r.text <> ','
)
SELECT line_no, file_name, malformed,
    cells[list_position(names, 'order_id')] AS order_id,
    cells[list_position(names, 'customer_id')] AS customer_id,
    cells[list_position(names, 'sku')] AS sku,
    cells[list_position(names, 'quantity')] AS quantity,
    cells[list_position(names, 'unit_price')] AS unit_price,
    cells[list_position(names, 'order_date')] AS order_date,
    cells[list_position(names, 'channel')] AS channel
FROM records
