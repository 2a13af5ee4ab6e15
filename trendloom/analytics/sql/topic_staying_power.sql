WITH seen AS @readings, crawls AS (
    SELECT *,
        coalesce(epoch_us(lead(crawled_at) OVER w) - epoch_us(crawled_at) <= 1800000000, false)
            AS goes_on
    FROM (SELECT DISTINCT source, crawled_at FROM seen)
    WINDOW w AS (PARTITION BY source ORDER BY crawled_at)
), numbered AS (
    -- Linked crawls get consecutive numbers; a pause skips one.
    SELECT *, coalesce(sum(2 - goes_on::INT) OVER (
        PARTITION BY source ORDER BY crawled_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n
    FROM crawls
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY source, title ORDER BY n) AS island
    FROM seen JOIN numbered USING (source, crawled_at)
), stays AS (
    SELECT @label_value AS sentiment_label, arg_max(goes_on, n) AS is_over,
        (epoch_us(max(crawled_at)) - epoch_us(min(crawled_at))) // 60000000 AS minutes
    FROM islands GROUP BY source, title, island
), lengths AS (
    SELECT sentiment_label, minutes, count(*) FILTER (is_over) AS ended,
        count(*) FILTER (NOT is_over) AS cut_off,
        (sum(count(*)) OVER (PARTITION BY sentiment_label ORDER BY minutes DESC))::BIGINT
            AS at_risk
    FROM stays GROUP BY sentiment_label, minutes
)
SELECT *,
    product(1 - ended / at_risk) OVER (PARTITION BY sentiment_label ORDER BY minutes)
        AS still_listed
FROM lengths
