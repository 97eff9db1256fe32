SELECT order_id, customer_id, sku, order_date, channel, order_date_key,
    quantity, is_return, unit_price, unit_cost, total_price, total_cost
FROM current_fact
