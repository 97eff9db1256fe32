SELECT * REPLACE ($time(created_at) AS created_at) FROM land_raw_customers
