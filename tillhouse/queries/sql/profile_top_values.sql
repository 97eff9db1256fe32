SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value)::INT
        AS value_rank,
    value, count(*) AS frequency
FROM raw_cells
WHERE value IS NOT NULL
GROUP BY table_name, column_name, value
QUALIFY value_rank <= 5
