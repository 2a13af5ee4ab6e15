WITH judged AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, crawled_at) AS window_start,
        max(crawled_at) OVER (PARTITION BY source ORDER BY seq)
            < window_start + INTERVAL 11 MINUTE AS is_open
    FROM @distinct_items WHERE source IS NOT NULL
)
SELECT source, window_start, count(*) FILTER (is_open) AS on_time,
    count(*) FILTER (NOT is_open) AS too_late,
    count(*) FILTER (is_open AND @score_value < 0) AS negative,
    max(@heat_value) FILTER (is_open) AS heat_max
FROM judged GROUP BY source, window_start
