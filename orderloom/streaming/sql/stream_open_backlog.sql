-- uses: current_lines
SELECT allocated_vendor_code AS vendor_code,
    count(*) AS open_lines,
    sum(b_gmv)::DECIMAL(28, 2) AS open_gmv,
    min(order_date) AS oldest_order_date
FROM current_lines
WHERE is_open
GROUP BY ALL
