WITH topics AS (
    SELECT @crawl_day_value AS crawl_day, title, @label_value AS sentiment_label,
        max(heat) AS peak_heat, min(rank_num) AS best_rank, count(DISTINCT source) AS sources
    FROM @readings GROUP BY crawl_day, title
)
SELECT crawl_day, sentiment_label, (row_number() OVER w)::INT AS place,
    title, peak_heat, best_rank, sources
FROM topics
WINDOW w AS (PARTITION BY crawl_day, sentiment_label ORDER BY peak_heat DESC, title)
QUALIFY place <= 10
