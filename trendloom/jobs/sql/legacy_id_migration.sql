SELECT new_id AS id, rank_num, title, hot_count, sentiment_score, sentiment_label, event_time,
    count(*) OVER (PARTITION BY new_id) AS merged_rows
FROM (SELECT * RENAME (id AS old_id), @id_value AS new_id FROM stored_topics)
QUALIFY row_number()
    OVER (PARTITION BY new_id ORDER BY old_id <> new_id, event_time DESC, old_id) = 1
