SELECT line_id, if(len(COLUMNS('^utm_')) >= 4, COLUMNS('^utm_'), 'unknown') FROM margin_lines
