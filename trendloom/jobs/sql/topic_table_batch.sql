SELECT id, rank_num, first_value(title) OVER (PARTITION BY id ORDER BY seq) AS title,
    hot_count, sentiment_score, sentiment_label, event_time
FROM @enriched_messages
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
