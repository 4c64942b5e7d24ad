-- Each logged conversion with its greatest value in its latest run.
SELECT click_id, conversion_name, conversion_time, adjustment_time, adjusted_value
FROM adjustment_log
QUALIFY 1 = row_number() OVER (
    PARTITION BY click_id, conversion_name, conversion_time
    ORDER BY adjustment_time DESC, adjusted_value DESC NULLS LAST
)
