-- uses: vendor_months
SELECT min(spelling) AS vendor_name, sum(COLUMNS('gmv'))::DECIMAL(28, 2)
FROM vendor_months
GROUP BY lower(spelling)
