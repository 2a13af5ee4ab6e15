SELECT * FROM feed_messages WHERE seq IN (SELECT seq FROM @parse_items)
