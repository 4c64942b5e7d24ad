-- uses: costed_lines
SELECT line_id, order_no, order_date FROM costed_lines WHERE is_recent
