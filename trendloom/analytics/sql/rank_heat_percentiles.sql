SELECT source, rank_num, n AS readings,
    heats[(n + 9) // 10] AS p10, heats[(n + 1) // 2] AS p50, heats[(9 * n + 9) // 10] AS p90
FROM (
    SELECT source, rank_num, count(*) AS n, list(heat ORDER BY heat) AS heats
    FROM @readings WHERE heat > 0 GROUP BY source, rank_num
)
