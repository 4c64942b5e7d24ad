-- uses: run_clearance_snapshot
SELECT line_id, line.sku, listed.sku AS listed_sku, listed.report_date AS snapshot_date
FROM order_lines line
LEFT JOIN run_clearance_snapshot listed ON lower(listed.sku) = lower(line.sku)
