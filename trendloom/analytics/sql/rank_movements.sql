WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY crawled_at) AS crawl FROM @readings
), later AS (SELECT source, title, crawl, rank_num AS new_rank FROM numbered),
earlier AS (SELECT source, title, crawl + 1 AS crawl, rank_num AS old_rank FROM numbered),
crawls AS (SELECT DISTINCT source, crawl, crawled_at FROM numbered WHERE crawl > 1)
SELECT source, crawled_at, title, old_rank, new_rank,
    CASE WHEN old_rank IS NULL THEN 'ENTERED' WHEN new_rank IS NULL THEN 'LEFT'
         WHEN new_rank < old_rank THEN 'UP' ELSE 'DOWN' END AS movement
FROM (SELECT * FROM later FULL JOIN earlier USING (source, title, crawl))
JOIN crawls USING (source, crawl)
WHERE old_rank IS DISTINCT FROM new_rank
