-- uses: enriched_lines
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
        allocated_vendor_code AS vendor_code,
        sum(b_gmv)::DECIMAL(28, 2) AS gmv
    FROM enriched_lines
    WHERE allocated_vendor_code IS NOT NULL AND order_date IS NOT NULL AND b_gmv IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY gmv DESC, vendor_code)::INT AS n
    FROM months
)
SELECT m.order_month, m.vendor_code, m.n AS seller_rank, m.gmv AS booked_gmv,
    earlier.n AS previous_rank, earlier.gmv AS previous_gmv
FROM ranked m
LEFT JOIN ranked earlier
    ON earlier.vendor_code = m.vendor_code
    AND earlier.order_month = m.order_month - INTERVAL 1 MONTH
WHERE m.n <= 50
