-- uses: last_sent_values
SELECT * FROM last_sent_values
