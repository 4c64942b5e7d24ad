-- uses: classified_lines
SELECT line_id, payment_mode, payment_type FROM classified_lines
