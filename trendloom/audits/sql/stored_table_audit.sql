SELECT id, expected_id, expected_score, id <> expected_id AS wrong_id,
    sentiment_score <> expected_score AS stale_score,
    sentiment_label <> ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][sign(sentiment_score) + 2] AS wrong_label
FROM (SELECT *, @id_value AS expected_id, @score_value AS expected_score FROM stored_topics)
WHERE wrong_id OR stale_score OR wrong_label
