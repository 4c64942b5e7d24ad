-- uses: classified_lines
-- The current version of each line.
SELECT * FROM classified_lines
QUALIFY 1 = row_number() OVER (
    PARTITION BY line_id
    ORDER BY report_date DESC, order_no DESC, sku DESC, order_date DESC, shipped_date DESC,
        cancellation_date DESC, line_status DESC, b_gmv DESC, sku_type DESC, allocation_mode DESC,
        utm_source DESC, payment_mode DESC, allocated_vendor_code DESC, allocated_vendor_name DESC
)
