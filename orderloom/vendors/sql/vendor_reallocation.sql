-- uses: current_lines
WITH speeds AS (
    SELECT lower(sku) AS product, allocated_vendor_code AS other,
        count(*) AS shipments, sum(shipped_date - order_date) / count(*) AS mean_days
    FROM current_lines
    WHERE shipped_date BETWEEN '2000-11-13' AND '2000-12-14' AND shipped_date >= order_date
    GROUP BY ALL
)
SELECT line_id, lower(sku) AS sku, allocated_vendor_code AS vendor_code, age::INT AS age_days,
    count(other) OVER line AS alternatives,
    other AS best_vendor_code, shipments AS best_shipments, mean_days AS best_mean_days
FROM current_lines
LEFT JOIN speeds ON product = lower(sku) AND other <> allocated_vendor_code
WHERE is_open AND age >= 12 AND allocated_vendor_code IS NOT NULL
WINDOW line AS (PARTITION BY line_id)
QUALIFY 1 = row_number() OVER (line ORDER BY mean_days, shipments DESC, other)
