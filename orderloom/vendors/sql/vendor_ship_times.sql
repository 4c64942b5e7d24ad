WITH shipped AS (
    SELECT allocated_vendor_code AS vendor_code, (shipped_date - order_date)::INT AS days
    FROM order_lines
    WHERE allocated_vendor_code IS NOT NULL AND shipped_date >= order_date
)
SELECT vendor_code,
    count(*) AS shipped_lines,
    avg(days) AS mean_days,
    list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS median_days,
    list(days ORDER BY days)[(90 * count(*) + 99) // 100] AS p90_days,
    list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_days,
    count(*) FILTER (days >= 12) AS late_lines
FROM shipped
GROUP BY vendor_code
