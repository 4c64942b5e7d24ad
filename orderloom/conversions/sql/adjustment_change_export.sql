-- uses: conversion_adjustments, last_sent_values
SELECT fresh.click_id, fresh.conversion_name, fresh.conversion_time,
    if(sent.click_id IS NULL, 'new', 'changed') AS change,
    sent.adjusted_value AS previous_value,
    fresh.adjusted_value
FROM conversion_adjustments fresh
LEFT JOIN last_sent_values sent
    ON sent.click_id = fresh.click_id
    AND sent.conversion_name = fresh.conversion_name
    AND sent.conversion_time IS NOT DISTINCT FROM fresh.conversion_time
WHERE fresh.adjusted_value IS NOT NULL AND fresh.adjusted_value IS DISTINCT FROM sent.adjusted_value
