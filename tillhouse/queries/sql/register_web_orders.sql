SELECT request_id,
    (SELECT coalesce(max(app_order_key), 0) FROM web_orders) + turn AS app_order_key,
    printf('O%06d', (SELECT next_number FROM next_order_id) + turn - 1) AS order_id,
    customer_id, sku, quantity, unit_price, date_trunc('second', received_at) AS order_date,
    channel, order_date AS created_at
FROM (
    SELECT *, row_number() OVER (ORDER BY received_at, request_id) AS turn
    FROM judged_requests WHERE outcome = 'accepted'
)
