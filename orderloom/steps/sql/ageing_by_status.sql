-- uses: ageing_with_total
SELECT * FROM ageing_with_total WHERE status <> 'Total'
