WITH sightings AS (
    SELECT title, source, min(crawled_at) AS first_seen FROM @listed_items GROUP BY title, source
)
SELECT *, (row_number() OVER w)::INT AS reach_order, first_value(source) OVER w AS origin,
    (epoch_us(first_seen) - epoch_us(first_value(first_seen) OVER w)) // 1000000 AS delay_seconds
FROM sightings
WINDOW w AS (PARTITION BY title ORDER BY first_seen, source)
QUALIFY count(*) OVER (PARTITION BY title) > 1
