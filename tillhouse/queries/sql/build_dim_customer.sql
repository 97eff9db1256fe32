SELECT customer_id, customer_name, country, segment, customer_created_at FROM stage_customers
