-- uses: owned_lines
WITH runs AS (
    SELECT range::DATE AS run_date FROM range(DATE '2000-11-16', DATE '2000-12-16', INTERVAL 1 DAY)
), totals AS (
    SELECT run_date,
        sum(b_gmv) FILTER (order_date = run_date - 1) AS received,
        sum(b_gmv) FILTER (shipped_date = run_date - 1) AS shipped,
        sum(b_gmv) FILTER (cancellation_date = run_date - 1) AS cancelled,
        sum(b_gmv) FILTER (is_open AND order_date < run_date) AS pending
    FROM runs
    LEFT JOIN owned_lines line ON least(order_date, shipped_date, cancellation_date) < run_date
    LEFT JOIN liquidation listed
        ON lower(listed.sku) = lower(line.sku) AND listed.report_date = run_date - 1
    GROUP BY run_date
)
SELECT run_date,
    (pending - received + shipped + cancelled)::DECIMAL(28, 2) AS total_pendency_till_yesterday,
    received::DECIMAL(28, 2) AS order_received_today,
    shipped::DECIMAL(28, 2) AS shipped_today,
    cancelled::DECIMAL(28, 2) AS cancelled_today,
    pending::DECIMAL(28, 2) AS total_pending
FROM totals
