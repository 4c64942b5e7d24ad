-- uses: last_day_movement
SELECT (total_pending - net_intake)::DECIMAL(28, 2) AS total_pendency_till_yesterday,
    * EXCLUDE (net_intake)
FROM (
    SELECT *, order_received_today - (shipped_today + cancelled_today) AS net_intake
    FROM last_day_movement
)
