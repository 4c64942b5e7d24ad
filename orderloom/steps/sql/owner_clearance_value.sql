-- uses: enriched_lines
SELECT spoc, liquidation_flag, sum(b_gmv)::DECIMAL(28, 2) AS gmv
FROM enriched_lines line
JOIN ops_owners listed ON lower(listed.ops_spoc_email) = lower(line.ops_spoc_email)
GROUP BY ALL
