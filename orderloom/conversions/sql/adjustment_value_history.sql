WITH runs AS (
    SELECT click_id, conversion_name, conversion_time, adjustment_time,
        max(adjusted_value) AS value,
        lag([max(adjusted_value)]) OVER conversion IS DISTINCT FROM [max(adjusted_value)] AS starts
    FROM adjustment_log
    GROUP BY click_id, conversion_name, conversion_time, adjustment_time
    WINDOW conversion AS (
        PARTITION BY click_id, conversion_name, conversion_time ORDER BY adjustment_time
    )
), versions AS (
    SELECT *, count_if(starts) OVER conversion::INT AS version,
        lead(adjustment_time) OVER conversion AS next_run
    FROM runs
    WINDOW conversion AS (
        PARTITION BY click_id, conversion_name, conversion_time ORDER BY adjustment_time
    )
)
SELECT click_id, conversion_name, conversion_time, version,
    min(adjustment_time) AS valid_from,
    last(next_run ORDER BY adjustment_time) AS valid_to,
    value AS adjusted_value,
    count(*) AS runs
FROM versions
GROUP BY ALL
