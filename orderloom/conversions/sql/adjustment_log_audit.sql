WITH entries AS (
    SELECT adjustment_time,
        dense_rank() OVER (ORDER BY adjustment_time) AS run,
        to_json([click_id, conversion_name, conversion_time])::VARCHAR AS conversion,
        count(*) AS copies,
        count(DISTINCT [adjusted_value]) AS different_values
    FROM adjustment_log
    GROUP BY adjustment_time, click_id, conversion_name, conversion_time
), dropped AS (
    SELECT run + 1 AS run, count(*) AS lost
    FROM entries entry
    WHERE NOT EXISTS (FROM entries WHERE run = entry.run + 1 AND conversion = entry.conversion)
    GROUP BY ALL
)
SELECT entry.adjustment_time,
    sum(entry.copies)::BIGINT AS row_count,
    count(*) AS conversions,
    count(*) FILTER (entry.copies > 1) AS repeated,
    count(*) FILTER (entry.different_values > 1) AS conflicting,
    count(*) FILTER (earlier.run IS NULL) AS gained,
    coalesce(any_value(lost), 0) AS lost
FROM entries entry
LEFT JOIN entries earlier ON earlier.run = entry.run - 1 AND earlier.conversion = entry.conversion
LEFT JOIN dropped ON dropped.run = entry.run
GROUP BY entry.adjustment_time
