-- uses: classified_lines
SELECT allocated_vendor_name AS spelling, month(order_date)::INT AS order_month,
    sum(b_gmv)::DECIMAL(28, 2) AS booked_gmv,
    sum(b_gmv) FILTER (is_shipped)::DECIMAL(28, 2) AS shipped_gmv
FROM classified_lines
WHERE allocated_vendor_name IS NOT NULL AND order_date BETWEEN '2000-09-01' AND '2000-12-31'
GROUP BY ALL
