-- uses: scored_pairs
SELECT click_id, conversion_name, conversion_time,
    sum(line_value)::BIGINT AS adjusted_value,
    count(*) AS pairs,
    count(DISTINCT line_id) AS lines,
    CASE
        WHEN 'current' NOT IN (SELECT model_name FROM margin_model) THEN 'no_model'
        WHEN conversion_time IS NULL THEN 'no_time'
        WHEN conversion_time > '2000-12-15 06:00:00+0000' THEN 'future_time'
        WHEN count(score) = 0 THEN 'no_value'
        WHEN count(score) < count(*) THEN 'partly_scored'
        WHEN count(*) > count(DISTINCT line_id) THEN 'inflated'
        ELSE 'ok'
    END AS status
FROM scored_pairs
GROUP BY click_id, conversion_name, conversion_time
