SELECT title, seq, sent_at, source, rank_num, @heat_value AS heat, @label_value AS sentiment_label
FROM @parse_items JOIN feed_messages USING (seq) ANTI JOIN stored_topics USING (title)
WHERE title <> ''
QUALIFY row_number() OVER (PARTITION BY title ORDER BY seq) = 1
