-- uses: enriched_lines
-- Sums are in paise, so that an exact half is still one after the division.
WITH months AS (
    SELECT spoc, month(order_date) AS m,
        sum(b_gmv * 100) AS booked,
        sum(b_gmv * 100) FILTER (is_shipped) AS shipped,
        sum(b_gmv * 100) FILTER (is_cancelled) AS cancelled
    FROM enriched_lines line
    JOIN ops_owners listed ON lower(listed.ops_spoc_email) = lower(line.ops_spoc_email)
    GROUP BY ALL
), rates AS (
    SELECT spoc, m, nullif(booked, 0) AS base,
        round(100 * shipped / base)::BIGINT AS shipped_rate,
        round(100 * if(m = 12, cancelled, booked - shipped) / base)::BIGINT AS cancelled_rate,
        round(100 * (booked - shipped - cancelled) / base)::BIGINT AS pending_rate
    FROM months
)
SELECT spoc,
    max(COLUMNS('(.*_rate)')) FILTER (m = 12) AS "dec_\1",
    max(COLUMNS('(.*_rate)')) FILTER (m = 10) AS "oct_\1",
    max(COLUMNS('(.*_rate)')) FILTER (m = 11) AS "nov_\1"
FROM rates
GROUP BY spoc
