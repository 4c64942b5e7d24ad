-- uses: classified_lines
SELECT DISTINCT allocated_vendor_code AS vendor_code, order_date,
    count(*) OVER recent AS lines,
    coalesce(sum(b_gmv) OVER recent, 0)::DECIMAL(28, 2) AS booked_gmv,
    coalesce(sum(b_gmv) FILTER (is_shipped) OVER recent, 0)::DECIMAL(28, 2) AS shipped_gmv,
    shipped_gmv / nullif(booked_gmv, 0) AS ff_rate
FROM classified_lines
WHERE allocated_vendor_code IS NOT NULL AND order_date IS NOT NULL
WINDOW recent AS (
    PARTITION BY allocated_vendor_code ORDER BY order_date RANGE INTERVAL 31 DAYS PRECEDING
)
