SELECT month, channel, category, country, count(*) AS line_count,
    $total(total_price) AS total_sales, $total(margin) AS total_margin,
    count(DISTINCT order_id) AS order_count
FROM current_fact
GROUP BY CUBE (month, channel, category, country)
HAVING count(*) > 0
