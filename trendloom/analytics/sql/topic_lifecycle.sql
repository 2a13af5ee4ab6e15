SELECT title, count(*) AS readings, count(DISTINCT source) AS sources,
    min(crawled_at) AS first_seen,
    max(crawled_at) AS last_seen, min(rank_num) AS best_rank, max(heat) AS peak_heat,
    first(crawled_at ORDER BY heat DESC, crawled_at) AS peak_at, @label_value AS sentiment_label
FROM @readings GROUP BY title
