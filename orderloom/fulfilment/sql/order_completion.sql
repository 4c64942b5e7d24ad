-- uses: current_lines
SELECT order_no,
    CASE
        WHEN bool_and(is_cancelled) THEN 'cancelled'
        WHEN bool_and(is_cancelled OR is_shipped) THEN 'complete'
        WHEN bool_or(is_shipped) THEN 'partial'
        ELSE 'open'
    END AS order_state,
    count(*) AS lines,
    count(DISTINCT allocated_vendor_code) AS vendor_count,
    sum(b_gmv)::DECIMAL(28, 2) AS gmv,
    if(order_state = 'complete', max(shipped_date) FILTER (is_shipped) - min(order_date), NULL)::INT
        AS days_to_complete
FROM current_lines
WHERE order_no IS NOT NULL
GROUP BY order_no
