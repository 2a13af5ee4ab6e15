WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER w AS step,
        sent_at < lag(sent_at) OVER w AS went_back
    FROM feed_messages WINDOW w AS (PARTITION BY partition_id ORDER BY msg_offset)
), top_keys AS (
    SELECT partition_id, msg_key AS top_key, count(*) AS n
    FROM feed_messages WHERE msg_key IS NOT NULL GROUP BY partition_id, msg_key
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY n DESC, msg_key) = 1
)
SELECT partition_id, count(*) AS records,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets, count(*) FILTER (step > 1) AS gaps,
    count(*) FILTER (went_back) AS out_of_order,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
    top_key, coalesce(n, 0) AS top_key_records
FROM steps LEFT JOIN top_keys USING (partition_id) GROUP BY partition_id, top_key, n
