-- uses: enriched_lines
SELECT row_number() OVER (ORDER BY name_key DESC, order_month) AS position,
    min(min(allocated_vendor_name)) OVER (PARTITION BY name_key) AS vendor_name,
    order_month,
    sum(b_gmv)::DECIMAL(28, 2) AS booked_gmv,
    sum(b_gmv) FILTER (is_shipped)::DECIMAL(28, 2) AS shipped_gmv
FROM (
    SELECT *, lower(allocated_vendor_name) AS name_key, month(order_date)::INT AS order_month
    FROM enriched_lines
)
WHERE name_key IS NOT NULL AND order_date BETWEEN '2000-09-01' AND '2000-12-31'
GROUP BY name_key, order_month
