SELECT table_name, count(*) FILTER (operation = 'insert') AS inserted,
    count(*) FILTER (operation = 'update') AS updated,
    count(*) FILTER (operation = 'delete') AS deleted, count(after) AS row_count,
    CASE
        WHEN sum(updated + deleted) OVER () > 0 THEN 'incremental'
        WHEN sum(inserted) OVER () > 0 THEN 'initial'
        ELSE 'none'
    END AS load_type
FROM warehouse_tables LEFT JOIN warehouse_changes USING (table_name)
GROUP BY table_name
