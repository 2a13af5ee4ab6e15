WITH readable AS (
    SELECT seq,
        coalesce(max(try_cast(whole AS INT)) FILTER (name = 'rank'), 0) AS rank_num,
        max(content) FILTER (name = 'title') AS title,
        max(content) FILTER (name = 'hot_count' AND kind NOT IN ('object', 'array')) AS hot_count,
        coalesce(max(whole) FILTER (name = 'first_crawled'), 0) AS first_crawled
    FROM @converted_fields GROUP BY seq
    HAVING count(*) FILTER (
        name = 'rank' AND try_cast(whole AS INT) IS NULL
        OR name = 'title' AND kind IN ('object', 'array')) = 0
), enriched AS (
    SELECT seq, @id_value AS id, title, @heat_value AS hot_count, @score_value AS sentiment_score,
        @label_value AS sentiment_label, @event_time_value AS event_time
    FROM readable
), applied AS (
    SELECT seq, if(seq = max(seq) OVER w, 'APPLIED', 'SUPERSEDED') AS outcome, id,
        first_value(title) OVER w AS title, last_value(hot_count) OVER w AS hot_count,
        last_value(sentiment_label) OVER w AS sentiment_label,
        last_value(event_time) OVER w AS event_time
    FROM enriched WINDOW w AS (
        PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT seq, coalesce(outcome, 'UNREPAIRED') AS outcome, id, title, hot_count, sentiment_label,
    event_time
FROM (SELECT seq FROM feed_messages EXCEPT SELECT seq FROM @parse_items)
LEFT JOIN applied USING (seq)
