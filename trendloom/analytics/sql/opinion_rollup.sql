SELECT crawl_day, source, count(DISTINCT title) AS titles, count(*) FILTER (score = 1) AS positive,
    count(*) FILTER (score = 0) AS neutral, count(*) FILTER (score = -1) AS negative,
    sum(heat)::DECIMAL(38, 0) AS heat_sum, sum(score * heat) / nullif(sum(heat), 0) AS mood
FROM (SELECT *, @crawl_day_value AS crawl_day, @score_value AS score FROM @readings)
GROUP BY CUBE (crawl_day, source) HAVING count(*) > 0
