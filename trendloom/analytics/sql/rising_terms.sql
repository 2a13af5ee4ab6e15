WITH seen AS (
    SELECT DISTINCT @crawl_day_value AS crawl_day, title FROM trend_items
), counts AS (
    SELECT crawl_day, term, count(*) AS titles
    FROM (SELECT crawl_day, unnest(@title_terms) AS term FROM seen) GROUP BY crawl_day, term
), compared AS (
    SELECT c.*, coalesce(b.titles, 0) AS titles_before,
        (c.titles + 1) / (titles_before + 1) AS growth
    FROM counts c LEFT JOIN counts b ON b.term = c.term AND b.crawl_day = c.crawl_day - 1
)
SELECT crawl_day, (row_number() OVER w)::INT AS place, term, titles, titles_before, growth
FROM compared
WHERE titles >= 3 AND growth > 1 AND crawl_day > (SELECT min(crawl_day) FROM seen)
WINDOW w AS (PARTITION BY crawl_day ORDER BY growth DESC, titles DESC, term)
QUALIFY place <= 50
