-- uses: recent_scores, parsed_clicks
SELECT order_number AS order_no, gclid AS click_id, conversion_name, conversion_time, adjusted_value
FROM parsed_clicks
JOIN (
    SELECT order_no AS order_number, utm_campaign AS conversion_name,
        sum(if(score < 1, 1, floor(score)))::BIGINT AS adjusted_value
    FROM recent_scores
    GROUP BY ALL
) USING (order_number)
WHERE len(gclid) > 5
