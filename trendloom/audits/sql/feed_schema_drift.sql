SELECT name AS field_name, kind, count(*) AS messages,
    min(sent_at) AS first_sent, max(sent_at) AS last_sent,
    name IN ('rank', 'title', 'hot_count', 'first_crawled', 'source') AS is_known
FROM @json_members JOIN feed_messages USING (seq)
WHERE name IS NOT NULL GROUP BY name, kind
