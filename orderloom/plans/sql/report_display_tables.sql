-- uses: fulfilment_daily_report
SELECT * EXCLUDE (top_seller) FROM fulfilment_daily_report
