WITH lookups (lookup, lookup_key) AS (
    SELECT 'vendor_accounts', vendor_code::VARCHAR FROM vendor_accounts
    UNION ALL SELECT 'liquidation', lower(sku) FROM liquidation WHERE report_date = '2000-12-14'
    UNION ALL SELECT 'sku_dimensions', sku FROM sku_dimensions
), facts (lookup, lookup_key, b_gmv) AS (
    SELECT 'vendor_accounts', allocated_vendor_code::VARCHAR, b_gmv FROM order_lines
    UNION ALL SELECT 'liquidation', lower(sku), b_gmv FROM order_lines
    UNION ALL SELECT 'sku_dimensions', sku, b_gmv FROM margin_lines
)
SELECT lookup, lookup_key, copies,
    count(*) AS lines,
    count(*) * (copies - 1) AS extra_lines,
    (coalesce(sum(b_gmv), 0) * (copies - 1))::DECIMAL(28, 2) AS extra_gmv
FROM (SELECT *, count(*) AS copies FROM lookups GROUP BY ALL)
JOIN facts USING (lookup, lookup_key)
WHERE copies > 1
GROUP BY lookup, lookup_key, copies
