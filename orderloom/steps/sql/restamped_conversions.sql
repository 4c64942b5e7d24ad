-- uses: last_sent_values
SELECT click_id, conversion_name, conversion_time,
    '2000-12-15 06:00:00+0000' AS adjustment_time,
    'RESTATE' AS adjustmenttype,
    adjusted_value,
    'INR' AS adjusted_value_currency
FROM last_sent_values
