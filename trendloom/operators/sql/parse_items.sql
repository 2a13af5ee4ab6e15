SELECT seq,
    coalesce(max(try_cast(whole AS INT)) FILTER (name = 'rank'), 0) AS rank_num,
    max(content) FILTER (name = 'title') AS title,
    max(content) FILTER (name = 'hot_count') AS hot_count,
    coalesce(max(whole) FILTER (name = 'first_crawled'), 0) AS first_crawled,
    max(content) FILTER (name = 'source') AS source
FROM @converted_fields GROUP BY seq
HAVING count(*) FILTER (
    name = 'rank' AND try_cast(whole AS INT) IS NULL
    OR name = 'first_crawled' AND whole IS NULL
    OR name IN ('title', 'hot_count', 'source') AND kind IN ('object', 'array')) = 0
