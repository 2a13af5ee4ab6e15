SELECT title, rank_num, id, hot_count, sentiment_score, sentiment_label, event_time, seq AS last_seq
FROM @enrich_items
QUALIFY row_number() OVER (PARTITION BY title, rank_num ORDER BY seq DESC) = 1
