WITH writes AS (
    SELECT DISTINCT *,
        (rank_num, hot_count, sentiment_score, sentiment_label, event_time) AS measures
    FROM @enrich_items
), changes AS (
    SELECT * REPLACE (first_value(title) OVER w AS title)
    FROM writes WINDOW w AS (PARTITION BY id ORDER BY seq)
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER w
)
SELECT id, rank_num, title, hot_count, sentiment_score, sentiment_label, event_time,
    row_number() OVER w AS version_no, seq AS from_seq, lead(seq) OVER w AS to_seq
FROM changes WINDOW w AS (PARTITION BY id ORDER BY seq)
