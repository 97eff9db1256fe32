SELECT * REPLACE (
    $number(quantity) AS quantity, $number(unit_price) AS unit_price,
    $time(order_date) AS order_date
)
FROM (
    SELECT line_no, $tidy(order_id) AS order_id, $tidy(customer_id) AS customer_id,
        $tidy(sku) AS sku, $tidy(quantity) AS quantity, $tidy(unit_price) AS unit_price,
        $tidy(order_date) AS order_date, $tidy(channel) AS channel
    FROM orders_file
)
