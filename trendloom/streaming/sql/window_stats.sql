SELECT event_time // 60000 * 60000 AS window_start, count(*) AS messages,
    sum(hot_count)::DECIMAL(38, 0) AS heat_sum, max(hot_count) AS heat_max,
    count(*) FILTER (sentiment_score = 1) AS positive,
    count(*) FILTER (sentiment_score = 0) AS neutral,
    count(*) FILTER (sentiment_score = -1) AS negative
FROM @enriched_messages GROUP BY window_start
