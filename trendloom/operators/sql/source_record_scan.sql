SELECT partition_id, msg_offset,
    'offset = ' || msg_offset || ', key = ' || coalesce(msg_key, 'null')
        || ', value = ' || coalesce(msg_value, 'null') AS line
FROM feed_messages
