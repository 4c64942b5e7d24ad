-- uses: classified_lines
SELECT lower(line_status) AS status, ageing_status IS NOT NULL AS in_ageing,
    is_open, is_shipped, is_cancelled,
    count(DISTINCT line_status) AS spellings,
    count(*) AS lines,
    sum(b_gmv)::DECIMAL(28, 2) AS gmv
FROM classified_lines
GROUP BY ALL
