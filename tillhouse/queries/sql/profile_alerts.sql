WITH measured AS (
    SELECT table_name, column_name, true AS is_text, count(*) AS n, count(DISTINCT value) AS kinds,
        count(*) - count(value) AS missing, 0 AS zeros, NULL AS skew
    FROM raw_cells GROUP BY table_name, column_name
    UNION ALL
    SELECT 'mart.fact_order_line', column_name, false, count(*), count(DISTINCT value),
        min(missing_count), min(zero_count), min(skewness)
    FROM fact_measures JOIN profile_numeric_summary USING (column_name) GROUP BY column_name
)
SELECT table_name, column_name, alert, metric
FROM measured, LATERAL (VALUES
    ('constant', kinds = 1, kinds::DOUBLE),
    ('unique', kinds = n, kinds),
    ('high_cardinality', is_text AND kinds > 50, kinds),
    ('missing', 100 * missing > n, 100 * missing / n),
    ('zeros', 100 * zeros > n, 100 * zeros / n),
    ('skewed', abs(skew) > 20, skew)
) v(alert, applies, metric)
WHERE applies
