SELECT seq, '【Kafka原始数据】> ' || coalesce(msg_value, 'null') AS line FROM feed_messages
