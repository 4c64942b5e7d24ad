-- uses: classified_lines
WITH valued AS (
    SELECT spoc, month(order_date) AS m, b_gmv AS booked,
        if(is_shipped, b_gmv, NULL) AS shipped,
        if(is_cancelled, b_gmv, NULL) AS cancelled
    FROM classified_lines
    JOIN vendor_accounts account ON vendor_code = allocated_vendor_code
    JOIN ops_owners listed ON lower(listed.ops_spoc_email) = lower(account.ops_spoc_email)
)
SELECT spoc,
    sum(COLUMNS('(.*ed)$')) FILTER (m = 12)::DECIMAL(28, 2) AS "dec_\1",
    sum(COLUMNS('(.*ed)$')) FILTER (m = 11)::DECIMAL(28, 2) AS "nov_\1",
    sum(COLUMNS('(.*ed)$')) FILTER (m = 10)::DECIMAL(28, 2) AS "oct_\1"
FROM valued
GROUP BY spoc
