SELECT snapshot, row_number() OVER (PARTITION BY snapshot ORDER BY channel) AS channel_key,
    channel AS channel_code,
    if(channel = 'ecommerce', 'E-commerce', upper(channel[1]) || channel[2:]) AS channel_name
FROM staged_lines
GROUP BY snapshot, channel
