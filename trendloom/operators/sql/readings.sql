SELECT source, title, crawled_at, rank_num, @heat_value AS heat
FROM @listed_items
QUALIFY row_number() OVER (PARTITION BY source, crawled_at, title ORDER BY seq DESC) = 1
