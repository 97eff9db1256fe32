SELECT DISTINCT request_id, received_at, outcome, body AS rejected_body
FROM judged_requests JOIN order_requests USING (request_id, received_at)
WHERE outcome <> 'accepted'
