-- uses: classified_lines
-- Marketplace lines, once per account of their vendor.
SELECT line.*, account.ops_spoc_email
FROM classified_lines line
LEFT JOIN vendor_accounts account ON account.vendor_code = line.allocated_vendor_code
WHERE lower(mode) IN ('marketplace sku', 'marketplace sku -dealer')
