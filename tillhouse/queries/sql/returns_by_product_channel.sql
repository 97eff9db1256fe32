SELECT sku, channel, count(*) AS line_count, count(*) FILTER (is_return) AS return_lines,
    $total(units_out) AS sold_units, $total(units_back) AS returned_units,
    $total(value_out) AS sold_value, $total(value_back) AS returned_value,
    returned_units / nullif(sold_units, 0) AS return_rate
FROM (
    SELECT *, greatest(quantity, 0) AS units_out, greatest(-quantity, 0) AS units_back,
        greatest(total_price, 0) AS value_out, greatest(-total_price, 0) AS value_back
    FROM current_fact
)
GROUP BY sku, channel
