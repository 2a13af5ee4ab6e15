SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (p.seq IS NULL) AS rejected,
    count(p.seq) FILTER (coalesce(title, '') = '') AS no_title,
    count(p.seq) FILTER (rank_num < 1) AS no_rank,
    count(p.seq) FILTER (@heat_value = 0) AS zero_heat,
    count(p.seq) FILTER (first_crawled NOT BETWEEN 1 AND 9223372036854775) AS clock_time
FROM feed_messages m LEFT JOIN @parse_items p ON m.seq = p.seq
GROUP BY hour_start
