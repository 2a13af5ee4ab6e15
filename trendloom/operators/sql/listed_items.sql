SELECT * FROM trend_items WHERE source IS NOT NULL AND title IS NOT NULL AND rank_num > 0
