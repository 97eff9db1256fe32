SELECT table_name, count(key) AS inserted, 0::BIGINT AS updated, 0::BIGINT AS deleted,
    count(key) AS row_count, if(sum(count(key)) OVER () > 0, 'initial', 'none') AS load_type
FROM warehouse_tables
LEFT JOIN (SELECT * FROM warehouse_rows WHERE snapshot = 'current') USING (table_name)
GROUP BY table_name
