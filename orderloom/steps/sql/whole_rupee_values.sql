SELECT line_id, b_gmv, round(b_gmv)::BIGINT AS whole_gmv FROM order_lines
