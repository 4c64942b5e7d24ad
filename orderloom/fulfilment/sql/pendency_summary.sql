-- uses: enriched_lines
SELECT (pending - received + shipped + cancelled)::DECIMAL(28, 2) AS total_pendency_till_yesterday,
    received::DECIMAL(28, 2) AS order_received_today,
    shipped::DECIMAL(28, 2) AS shipped_today,
    cancelled::DECIMAL(28, 2) AS cancelled_today,
    pending::DECIMAL(28, 2) AS total_pending
FROM (
    SELECT sum(b_gmv) FILTER (order_date = '2000-12-14') AS received,
        sum(b_gmv) FILTER (shipped_date = '2000-12-14') AS shipped,
        sum(b_gmv) FILTER (cancellation_date = '2000-12-14') AS cancelled,
        sum(b_gmv) FILTER (is_open AND age > 0) AS pending
    FROM enriched_lines
)
