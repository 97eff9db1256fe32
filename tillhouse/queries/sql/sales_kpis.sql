SELECT $total(total_price) AS total_sales, $total(margin) AS total_margin,
    count(*) - count(total_cost) AS lines_without_cost, count(DISTINCT order_id) AS order_count,
    total_sales / nullif(order_count, 0) AS average_ticket
FROM current_fact
