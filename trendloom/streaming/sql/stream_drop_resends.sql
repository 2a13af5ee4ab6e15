SELECT min(seq) AS seq, sent_at, msg_value FROM feed_messages GROUP BY sent_at, msg_value
