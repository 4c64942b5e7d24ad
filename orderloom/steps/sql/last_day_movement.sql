-- uses: classified_lines
SELECT sum(b_gmv) FILTER (order_date = '2000-12-14')::DECIMAL(28, 2) AS order_received_today,
    sum(b_gmv) FILTER (shipped_date = '2000-12-14')::DECIMAL(28, 2) AS shipped_today,
    sum(b_gmv) FILTER (cancellation_date = '2000-12-14')::DECIMAL(28, 2) AS cancelled_today,
    sum(b_gmv) FILTER (is_open AND age > 0)::DECIMAL(28, 2) AS total_pending
FROM classified_lines
