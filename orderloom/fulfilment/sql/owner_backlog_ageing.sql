-- uses: enriched_lines
SELECT if(grouping(allocated_vendor_code) = 1, 'owner', 'vendor') AS level,
    spoc,
    allocated_vendor_code AS vendor_code,
    sum(b_gmv) FILTER (age BETWEEN 1 AND 3)::DECIMAL(28, 2) AS "1_2_days",
    sum(b_gmv) FILTER (age BETWEEN 4 AND 6)::DECIMAL(28, 2) AS "3_5_days",
    sum(b_gmv) FILTER (age BETWEEN 7 AND 9)::DECIMAL(28, 2) AS "6_8_days",
    sum(b_gmv) FILTER (age BETWEEN 10 AND 11)::DECIMAL(28, 2) AS "9_10_days",
    sum(b_gmv) FILTER (age >= 12)::DECIMAL(28, 2) AS above_10_days,
    sum(b_gmv)::DECIMAL(28, 2) AS total_pending
FROM enriched_lines
LEFT JOIN (SELECT lower(ops_spoc_email) AS email, min(spoc) AS spoc FROM ops_owners GROUP BY ALL)
    ON email = lower(ops_spoc_email)
WHERE ageing_status IS NOT NULL
GROUP BY GROUPING SETS ((spoc, allocated_vendor_code), (spoc))
