SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
    100 * missing_count / row_count AS missing_percent,
    row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, column_name)::INT
        AS missing_rank
FROM raw_cells
GROUP BY table_name, column_name
