SELECT source, count(*) AS received, count(*) FILTER (late > 60000000) AS over_1m,
    count(*) FILTER (late > 600000000) AS over_10m, count(*) FILTER (late > 3600000000) AS over_1h,
    max(late) // 1000000 AS max_late_seconds
FROM (
    SELECT source, epoch_us(max(crawled_at) OVER (ORDER BY seq)) - epoch_us(crawled_at) AS late
    FROM @distinct_items
)
GROUP BY source
