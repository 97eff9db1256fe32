WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot, table_name, key ORDER BY position) AS turn
    FROM warehouse_rows
)
SELECT table_name, key, b.position AS position_before, a.position AS position_after,
    b.content AS before, a.content AS after, coalesce(a.content, b.content) AS latest,
    CASE
        WHEN b.snapshot IS NULL THEN 'insert'
        WHEN a.snapshot IS NULL THEN 'delete'
        WHEN a.content IS DISTINCT FROM b.content THEN 'update'
        ELSE 'none'
    END AS operation
FROM (SELECT * FROM turns WHERE snapshot = 'prior') b
FULL JOIN (SELECT * FROM turns WHERE snapshot = 'current') a USING (table_name, key, turn)
