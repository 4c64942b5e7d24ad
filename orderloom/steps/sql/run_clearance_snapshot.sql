SELECT sku, report_date FROM liquidation WHERE report_date = '2000-12-14'
