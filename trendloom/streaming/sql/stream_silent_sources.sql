WITH gaps AS (
    SELECT source, crawled_at AS silent_from,
        lead(crawled_at) OVER (PARTITION BY source ORDER BY crawled_at) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(crawled_at) OVER ())) - epoch_us(crawled_at) AS quiet
    FROM (SELECT DISTINCT source, crawled_at FROM trend_items)
)
SELECT source, silent_from, resumed_at, quiet // 1000000 AS silent_seconds
FROM gaps WHERE source IS NOT NULL AND quiet > 900000000
