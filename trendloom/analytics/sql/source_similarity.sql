WITH shown AS (
    SELECT source, title, count(*) OVER (PARTITION BY source) AS n
    FROM @listed_items GROUP BY source, title
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared,
    a.n + b.n - shared AS combined,
    shared / combined AS similarity
FROM shown a JOIN shown b ON a.title = b.title AND a.source < b.source
GROUP BY a.source, b.source, a.n, b.n HAVING 10 * shared >= combined
