-- uses: classified_lines
SELECT line_id, mode, b_gmv
FROM classified_lines
WHERE lower(mode) IN ('marketplace sku', 'marketplace sku -dealer')
