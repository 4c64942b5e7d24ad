-- uses: line_owner_emails
SELECT line_id, line.ops_spoc_email, spoc
FROM line_owner_emails line
JOIN ops_owners listed ON lower(listed.ops_spoc_email) = lower(line.ops_spoc_email)
