-- uses: enriched_lines
WITH aged AS (
    SELECT order_date, ifnull(b_gmv, 0) AS gmv,
        least(shipped_date, cancellation_date) AS closed,
        (closed = shipped_date) IS TRUE AS as_shipped,
        unnest(range(DATE '2000-12-15' - order_date))::INT AS age_days
    FROM enriched_lines
)
SELECT date_trunc('month', order_date)::DATE AS order_month, age_days,
    count(*) AS lines,
    sum(gmv)::DECIMAL(28, 2) AS booked_gmv,
    sum(if(closed <= order_date + age_days AND as_shipped, gmv, 0)) / nullif(sum(gmv), 0)
        AS shipped_share,
    sum(if(closed <= order_date + age_days AND NOT as_shipped, gmv, 0)) / nullif(sum(gmv), 0)
        AS cancelled_share
FROM aged
GROUP BY order_month, age_days
