-- uses: enriched_lines
WITH months AS (
    SELECT spoc, date_trunc('month', order_date)::DATE AS order_month,
        coalesce(sum(b_gmv), 0) AS booked,
        coalesce(sum(b_gmv) FILTER (is_shipped), 0) AS shipped,
        coalesce(sum(b_gmv) FILTER (is_cancelled), 0) AS cancelled
    FROM enriched_lines line
    JOIN ops_owners listed ON lower(listed.ops_spoc_email) = lower(line.ops_spoc_email)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.spoc, m.order_month,
    m.booked::DECIMAL(28, 2) AS booked_gmv,
    m.shipped / nullif(m.booked, 0) AS shipped_share,
    m.cancelled / nullif(m.booked, 0) AS cancelled_share,
    (m.booked - m.shipped - m.cancelled) / nullif(m.booked, 0) AS pending_share,
    earlier.shipped / nullif(earlier.booked, 0) AS previous_shipped_share
FROM months m
LEFT JOIN months earlier
    ON earlier.spoc = m.spoc AND earlier.order_month = m.order_month - INTERVAL 1 MONTH
