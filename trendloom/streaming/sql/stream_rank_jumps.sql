WITH fresh AS (
    SELECT * FROM (SELECT DISTINCT * FROM @listed_items)
    QUALIFY coalesce(crawled_at > max(crawled_at) OVER (
        PARTITION BY source, title ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT seq, source, title, crawled_at, lag(rank_num) OVER w AS old_rank, rank_num AS new_rank
FROM fresh WINDOW w AS (PARTITION BY source, title ORDER BY seq)
QUALIFY old_rank - new_rank >= 5 AND crawled_at <= lag(crawled_at) OVER w + INTERVAL 30 MINUTE
