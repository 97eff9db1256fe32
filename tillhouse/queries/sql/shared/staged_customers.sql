SELECT * FROM winning_customers WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
