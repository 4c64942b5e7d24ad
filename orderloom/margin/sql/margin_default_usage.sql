-- uses: costed_lines
WITH replaced AS (
    SELECT exact_revenue, COLUMNS([
            'length', 'breadth', 'height', 'weight', 'booked_device', 'sku_type', 'brand',
            'leaf_category', 'category', 'c1_category', 'allocated_vendor_code', 'warehouse_code'
        ]) IS NULL,
        (len(COLUMNS('^utm_')) >= 4) IS NOT TRUE
    FROM costed_lines LEFT JOIN sku_dimensions USING (sku)
    WHERE is_recent AND reason IS NULL
), features AS (
    SELECT unnest([
        'length', 'breadth', 'height', 'weight', 'booked_device', 'sku_type', 'brand',
        'leaf_category', 'category', 'c1_category', 'allocated_vendor_code', 'warehouse_code',
        'utm_source', 'utm_campaign', 'utm_medium'
    ]) AS feature
)
SELECT feature,
    count(defaulted) AS feature_rows,
    count(*) FILTER (defaulted) AS defaulted_rows,
    coalesce(sum(exact_revenue) FILTER (defaulted), 0)::DECIMAL(28, 2) AS defaulted_revenue
FROM features
LEFT JOIN (
    UNPIVOT replaced ON COLUMNS(* EXCLUDE (exact_revenue)) INTO NAME feature VALUE defaulted
) USING (feature)
GROUP BY feature
