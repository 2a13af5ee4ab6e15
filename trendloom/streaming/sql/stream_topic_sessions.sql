WITH marked AS (
    SELECT *, crawled_at > lag(crawled_at) OVER w + INTERVAL 15 MINUTE AS opens
    FROM @distinct_items WHERE title IS NOT NULL
    WINDOW w AS (PARTITION BY title ORDER BY crawled_at)
), waves AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY title ORDER BY crawled_at) AS wave
    FROM marked
)
SELECT title, min(crawled_at) AS wave_start, max(crawled_at) AS wave_end, count(*) AS sightings,
    max(@heat_value) AS peak_heat
FROM waves GROUP BY title, wave
