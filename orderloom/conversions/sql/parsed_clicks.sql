-- Every order with its number as an integer and its time as the ad platform writes it.
SELECT *,
    TRY_CAST(regexp_extract(order_no, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS order_number,
    strftime(order_booked_date, '%Y-%m-%d %H:%M:%S+0000') AS conversion_time
FROM order_clicks
