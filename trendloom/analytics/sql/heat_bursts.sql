SELECT source, title, crawled_at, heat, count(*) OVER w AS history, avg(heat) OVER w AS baseline,
    heat / avg(heat) OVER w AS ratio
FROM @readings WHERE heat > 0
WINDOW w AS (
    PARTITION BY source, title ORDER BY epoch_us(crawled_at)
    RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING
)
QUALIFY history >= 5 AND heat::HUGEINT * history >= 3 * sum(heat) OVER w
