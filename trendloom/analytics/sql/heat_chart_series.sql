WITH filled AS (
    SELECT source, title,
        time_bucket(INTERVAL 1 MINUTE, crawled_at) + to_minutes(age) AS minute_start,
        heat, rank_num, age > 0 AS carried
    FROM (SELECT *, unnest(range(10)) AS age FROM @readings)
    WINDOW w AS (PARTITION BY source, title, minute_start ORDER BY crawled_at DESC)
    QUALIFY row_number() OVER w = 1
)
SELECT *, avg(heat) OVER recent AS smoothed
FROM filled
WINDOW recent AS (PARTITION BY source, title ORDER BY epoch(minute_start) RANGE 240 PRECEDING)
