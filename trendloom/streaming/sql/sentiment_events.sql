SELECT seq, id, sentiment_score AS score, sentiment_label AS label, event_time AS event_ts
FROM @enriched_messages
