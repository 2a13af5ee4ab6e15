WITH writes AS (
    SELECT id, time_bucket(INTERVAL 1 HOUR, crawled_at) AS hour_start,
        seq = min(seq) OVER (PARTITION BY id)
            AND id NOT IN (SELECT id FROM stored_topics) AS is_insert
    FROM (SELECT *, @id_value AS id FROM @distinct_items)
)
SELECT hour_start, count(*) FILTER (is_insert) AS inserts,
    count(*) FILTER (NOT is_insert) AS updates,
    count(DISTINCT id) AS ids_touched,
    ((SELECT count(*) FROM stored_topics)
        + sum(inserts) OVER (ORDER BY hour_start))::BIGINT AS table_rows
FROM writes GROUP BY hour_start
