-- uses: classified_lines
SELECT if(grouping(m) = 1, 'ALL', m) AS mode,
    if(grouping(p) = 1, 'ALL', p) AS payment_type,
    if(grouping(f) = 1, 'ALL', f) AS liquidation_flag,
    count(*) AS lines,
    sum(b_gmv)::DECIMAL(28, 2) AS gmv
FROM (
    SELECT lower(mode) AS m, payment_type AS p, b_gmv,
        if(lower(sku) IN (SELECT lower(sku) FROM liquidation WHERE report_date = '2000-12-14'),
            'True', 'False') AS f
    FROM classified_lines
)
GROUP BY CUBE (m, p, f)
