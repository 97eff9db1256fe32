-- The tiles over all lines and over the filtered ones.
WITH lines AS (
    SELECT 'all' AS scope, * FROM current_fact
    UNION ALL
    SELECT 'filtered', * FROM current_fact
    WHERE order_date::DATE BETWEEN '2024-02-10' AND '2024-12-20'
        AND channel IN ('retail', 'wholesale')
        AND category IN ('Bouquets', 'Cut Stems', 'Foliage')
        AND country IN ('Avrenia', 'Belmarro', 'Unknown')
), headline AS (
    SELECT scope, $total(total_price)::DOUBLE AS sales, $total(margin)::DOUBLE AS earned,
        count(DISTINCT order_id) AS tickets
    FROM (VALUES ('all'), ('filtered')) scopes(scope) LEFT JOIN lines USING (scope)
    GROUP BY scope
)
SELECT scope, 'kpi' AS tile,
    unnest(['total_sales', 'total_margin', 'order_count', 'average_ticket']) AS label,
    unnest([sales, earned, tickets, sales / nullif(tickets, 0)]) AS value
FROM headline
UNION ALL
SELECT scope, 'sales_by_month', month, $total(total_price) FROM lines GROUP BY ALL
UNION ALL
SELECT scope, 'sales_by_channel', channel_name, $total(total_price)
FROM lines JOIN build_dim_channel ON channel = channel_code GROUP BY ALL
UNION ALL
SELECT scope, 'margin_by_category', category, $total(margin) FROM lines GROUP BY ALL
UNION ALL
SELECT scope, 'top_customers_by_revenue', customer_id, $total(total_price) AS revenue
FROM lines GROUP BY scope, customer_id
QUALIFY row_number() OVER (PARTITION BY scope ORDER BY revenue DESC, customer_id) <= 10
UNION ALL
SELECT scope, 'top_products_by_units', sku, $total(quantity) AS units
FROM lines GROUP BY scope, sku
QUALIFY row_number() OVER (PARTITION BY scope ORDER BY units DESC, sku) <= 10
