-- uses: enriched_lines
WITH stays AS (
    SELECT order_date AS entered, b_gmv,
        least(shipped_date, cancellation_date) AS closed,
        if(closed < order_date, order_date, closed) AS departed,
        (closed = shipped_date) IS TRUE AS as_shipped
    FROM enriched_lines
    WHERE order_date IS NOT NULL
), days AS (
    SELECT range::DATE AS day FROM range(DATE '1999-09-01', DATE '2000-12-15', INTERVAL 1 DAY)
), balances AS (
    SELECT day,
        sum(b_gmv) FILTER (entered < day) AS opening,
        sum(b_gmv) FILTER (entered = day) AS received,
        sum(b_gmv) FILTER (departed = day AND as_shipped) AS shipped,
        sum(b_gmv) FILTER (departed = day AND NOT as_shipped) AS cancelled,
        sum(b_gmv) FILTER (departed IS DISTINCT FROM day) AS closing
    FROM days
    LEFT JOIN stays ON day BETWEEN entered AND coalesce(departed, DATE '9999-12-31')
    GROUP BY day
)
SELECT day AS backlog_date, coalesce(COLUMNS(* EXCLUDE (day)), 0)::DECIMAL(28, 2) FROM balances
