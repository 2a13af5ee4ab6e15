WITH due AS (
    SELECT *, max(sent_at) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS replay_at
    FROM feed_messages
)
SELECT seq, partition_id, msg_offset, replay_at, replay_at > sent_at AS held_back,
    row_number() OVER (ORDER BY replay_at, partition_id, msg_offset, seq) AS replay_no
FROM due
