-- uses: owned_lines
-- Marketplace lines, once per account and per listing in the run's clearance snapshot.
SELECT line.*, if(listed.sku IS NOT NULL, 'True', 'False') AS liquidation_flag
FROM owned_lines line
LEFT JOIN liquidation listed
    ON lower(listed.sku) = lower(line.sku) AND listed.report_date = DATE '2000-12-14'
