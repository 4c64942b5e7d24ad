-- uses: model_scores, parsed_clicks
WITH logged AS (
    SELECT adjustment_time, adjusted_value FROM adjustment_log
    UNION ALL
    SELECT run_date || ' 06:00:00+0000', sum(if(score < 1, 1, floor(score))::BIGINT)
    FROM (VALUES (DATE '2000-12-15'), (DATE '2000-12-16')) runs (run_date)
    JOIN model_scores line ON run_date - order_date BETWEEN 1 AND 32
    JOIN parsed_clicks click ON click.order_number = line.order_no
    WHERE model_name = 'current' AND len(gclid) > 5
    GROUP BY run_date, gclid, utm_campaign, conversion_time
)
SELECT adjustment_time,
    count(*) AS row_count,
    count(*) - count(adjusted_value) AS null_values,
    sum(adjusted_value)::BIGINT AS total_value
FROM logged
GROUP BY adjustment_time
