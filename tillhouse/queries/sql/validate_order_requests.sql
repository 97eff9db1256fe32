SELECT request_id, outcome, customer_id, sku, quantity, unit_price, channel
FROM judged_requests WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT request_id, outcome FROM judged_requests WHERE outcome <> 'accepted'
