WITH records AS (
    SELECT seq, sent_at::DATE AS report_day,
        seq = min(seq) OVER (PARTITION BY sent_at, msg_value) AS is_first
    FROM feed_messages
), judged AS (
    SELECT report_day, is_first, is_first AND id IS NOT NULL AS is_accepted, hot_count,
        sentiment_label AS label, if(is_accepted, nullif(title, ''), NULL) AS topic
    FROM records LEFT JOIN @enriched_messages USING (seq)
)
SELECT report_day, count(*) AS received, count(*) FILTER (NOT is_first) AS resent,
    count(*) FILTER (is_first AND NOT is_accepted) AS rejected,
    count(*) FILTER (is_accepted) AS accepted, count(DISTINCT topic) AS topics,
    count(DISTINCT topic) FILTER (report_day = first_day) AS new_topics,
    count(DISTINCT topic) FILTER (label = 'POSITIVE') AS positive,
    count(DISTINCT topic) FILTER (label = 'NEGATIVE') AS negative,
    first(topic ORDER BY hot_count DESC, topic) FILTER (is_accepted AND label = 'NEGATIVE')
        AS top_negative
FROM (SELECT *, min(report_day) OVER (PARTITION BY topic) AS first_day FROM judged)
GROUP BY report_day
