SELECT source, rank_num, crawled_at, title, @heat_value AS heat, @label_value AS sentiment_label
FROM trend_items WHERE source IS NOT NULL AND rank_num > 0
QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY source)
    AND row_number() OVER (PARTITION BY source, crawled_at, rank_num ORDER BY seq DESC) = 1
