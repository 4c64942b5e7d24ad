-- uses: last_sent_values, parsed_clicks, current_lines
SELECT sent.*
FROM last_sent_values sent
JOIN parsed_clicks click
    ON gclid = click_id AND click.conversion_time IS NOT DISTINCT FROM sent.conversion_time
JOIN current_lines line
    ON TRY_CAST(regexp_extract(line.order_no, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) = order_number
WHERE len(gclid) > 5 AND sent.adjusted_value IS NOT NULL
GROUP BY ALL
HAVING bool_and(is_cancelled)
