WITH lines AS (
    SELECT *, count(DISTINCT title) OVER (PARTITION BY source, crawled_at, rank_num) AS holders
    FROM trend_items WHERE source IS NOT NULL
), crawls AS (
    SELECT source, crawled_at, count(DISTINCT seq) AS received,
        count(DISTINCT rank_num) FILTER (rank_num > 0) AS ranks,
        count(DISTINCT rank_num) FILTER (rank_num > 0 AND holders > 1) AS contested
    FROM lines GROUP BY source, crawled_at
), usual AS (
    SELECT source, ranks AS usual_ranks FROM crawls GROUP BY source, ranks
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, ranks DESC) = 1
)
SELECT *, ranks < usual_ranks AS is_short FROM crawls JOIN usual USING (source)
