SELECT line_id, b_gmv, format('₹{:,}', round_even(b_gmv, 0)::BIGINT) AS display_value
FROM order_lines
