-- uses: parsed_clicks, feature_rows
SELECT order_booked_date::DATE AS booked_date,
    CASE
        WHEN gclid IS NULL THEN 'no_click'
        WHEN len(gclid) <= 5 THEN 'short_click'
        WHEN order_number IS NULL THEN 'bad_order_no'
        WHEN scored.order_no IS NULL THEN 'no_feature_row'
        ELSE 'matched'
    END AS outcome,
    count(*) AS order_rows,
    count(DISTINCT gclid) AS click_count
FROM parsed_clicks
LEFT JOIN (SELECT DISTINCT order_no FROM feature_rows WHERE is_recent) scored
    ON scored.order_no = order_number
GROUP BY ALL
