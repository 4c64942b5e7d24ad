-- uses: enriched_lines
SELECT allocated_vendor_code AS vendor_code, ops_spoc_email,
    CASE
        WHEN allocated_vendor_code IS NULL THEN 'no_vendor'
        WHEN ops_spoc_email IS NULL THEN 'no_owner'
        ELSE 'unlisted_owner'
    END AS reason,
    sum(b_gmv)::DECIMAL(28, 2) AS booked_gmv
FROM enriched_lines line
WHERE NOT EXISTS (
    FROM vendor_accounts account
    JOIN ops_owners listed ON lower(listed.ops_spoc_email) = lower(account.ops_spoc_email)
    WHERE account.vendor_code = line.allocated_vendor_code
)
GROUP BY ALL
