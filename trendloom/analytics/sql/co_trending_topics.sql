WITH shown AS (
    SELECT source, crawled_at, title, count(*) OVER (PARTITION BY title) AS n
    FROM @listed_items GROUP BY source, crawled_at, title
), pairs AS (
    SELECT a.title, b.title AS partner, count(*) AS together,
        together / (a.n + b.n - together) AS overlap
    FROM shown a
    JOIN shown b ON a.source = b.source AND a.crawled_at = b.crawled_at AND a.title <> b.title
    GROUP BY a.title, b.title, a.n, b.n HAVING together >= 5
)
SELECT title, (row_number() OVER w)::INT AS place, partner, together, overlap
FROM pairs
WINDOW w AS (PARTITION BY title ORDER BY overlap DESC, together DESC, partner)
QUALIFY place <= 5
