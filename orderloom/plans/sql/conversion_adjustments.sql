-- uses: scored_pairs
SELECT click_id, conversion_name, conversion_time,
    '2000-12-15 06:00:00+0000' AS adjustment_time,
    'RESTATE' AS adjustmenttype,
    sum(line_value)::BIGINT AS adjusted_value,
    'INR' AS adjusted_value_currency
FROM scored_pairs
GROUP BY click_id, conversion_name, conversion_time
