WITH feed AS (
    SELECT title, time_bucket(INTERVAL 10 MINUTE, sent_at) AS window_start,
        count(*) AS n, max(@heat_value) AS heat
    FROM @parse_items JOIN feed_messages USING (seq)
    WHERE title IS NOT NULL GROUP BY title, window_start
), items AS (
    SELECT title, time_bucket(INTERVAL 10 MINUTE, crawled_at) AS window_start,
        count(*) AS n, max(@heat_value) AS heat
    FROM trend_items WHERE title IS NOT NULL GROUP BY title, window_start
)
SELECT title, window_start, coalesce(feed.n, 0) AS feed_rows, coalesce(items.n, 0) AS item_rows,
    feed.heat AS feed_heat, items.heat AS item_heat
FROM feed FULL JOIN items USING (title, window_start)
