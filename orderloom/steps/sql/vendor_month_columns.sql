-- uses: vendor_months
SELECT lower(spelling) AS name,
    sum(COLUMNS('gmv'))::DECIMAL(28, 2),
    sum(COLUMNS('(.*gmv)')) FILTER (order_month = 12)::DECIMAL(28, 2) AS "dec_\1",
    sum(COLUMNS('(.*gmv)')) FILTER (order_month = 11)::DECIMAL(28, 2) AS "nov_\1",
    sum(COLUMNS('(.*gmv)')) FILTER (order_month = 10)::DECIMAL(28, 2) AS "oct_\1"
FROM vendor_months
GROUP BY name
