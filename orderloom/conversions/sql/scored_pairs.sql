-- uses: recent_scores, parsed_clicks
-- Every scored line with every click row of its order.
SELECT gclid AS click_id, utm_campaign AS conversion_name, conversion_time, line_id,
    score, if(score < 1, 1, floor(score))::BIGINT AS line_value, exact_revenue, exact_cm
FROM recent_scores line
JOIN parsed_clicks click ON click.order_number = line.order_no
WHERE len(gclid) > 5
