SELECT row_number() OVER (ORDER BY app_order_key DESC)::INT AS position,
    * REPLACE ($time(order_date) AS order_date, $time(created_at) AS created_at)
FROM (
    SELECT * REPLACE ($tidy(order_date) AS order_date, $tidy(created_at) AS created_at)
    FROM web_orders
)
QUALIFY position <= 20
