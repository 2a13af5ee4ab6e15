SELECT DISTINCT * FROM trend_items
