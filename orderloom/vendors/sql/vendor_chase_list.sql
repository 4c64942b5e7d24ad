-- uses: current_lines
SELECT allocated_vendor_code AS vendor_code,
    row_number() OVER (vendor ORDER BY age DESC, b_gmv DESC NULLS LAST, line_id)::INT AS priority,
    line_id, order_no, age::INT AS age_days, b_gmv,
    count(*) OVER vendor AS vendor_overdue_lines
FROM current_lines
WHERE is_open AND age >= 12 AND allocated_vendor_code IS NOT NULL
WINDOW vendor AS (PARTITION BY allocated_vendor_code)
QUALIFY priority <= 10
