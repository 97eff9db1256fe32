SELECT row_number() OVER (ORDER BY channel)::INT AS position, channel
FROM land_raw_orders
WHERE channel IS NOT NULL
GROUP BY channel
