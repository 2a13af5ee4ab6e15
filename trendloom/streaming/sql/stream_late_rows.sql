SELECT id, arg_max(heat, seq) AS hot_count, arg_max(at_ms, seq) AS event_time,
    max(at_ms) AS newest_event_time,
    count(*) FILTER (is_late) AS late_rows, event_time < newest_event_time AS went_back
FROM (
    SELECT id, seq, hot_count AS heat, event_time AS at_ms,
        event_time < max(event_time) OVER (PARTITION BY id ORDER BY seq) AS is_late
    FROM (SELECT DISTINCT * FROM @enrich_items)
)
GROUP BY id
