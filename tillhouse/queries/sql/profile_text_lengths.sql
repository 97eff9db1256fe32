SELECT table_name, column_name, count(value) AS value_count,
    min(length(value))::INT AS min_length, quantile_disc(length(value), 0.5)::INT AS median_length,
    max(length(value))::INT AS max_length, avg(length(value)) AS mean_length
FROM raw_cells
GROUP BY ALL
