WITH peaks AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, crawled_at) AS window_start, title,
        max(@heat_value) AS peak_heat
    FROM trend_items WHERE title IS NOT NULL GROUP BY window_start, title
)
SELECT window_start, (row_number() OVER w)::INT AS place,
    title, peak_heat, @label_value AS sentiment_label
FROM peaks
WINDOW w AS (PARTITION BY window_start ORDER BY peak_heat DESC, title)
QUALIFY place <= 10
