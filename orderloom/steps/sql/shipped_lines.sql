-- uses: classified_lines
SELECT line_id, line_status, shipped_date, b_gmv FROM classified_lines WHERE is_shipped
