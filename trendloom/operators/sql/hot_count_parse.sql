SELECT seq, hot_count, @heat_value AS heat FROM trend_items
