WITH shown AS (
    SELECT DISTINCT source, time_bucket(INTERVAL 1 HOUR, crawled_at) AS shown_at, title,
        @score_value AS score
    FROM @listed_items
), hours AS (
    SELECT DISTINCT source, shown_at AS hour_start FROM shown
), compared AS (
    SELECT source, hour_start,
        count(*) FILTER (shown_at = hour_start) AS topics,
        count(*) FILTER (shown_at < hour_start) AS topics_before,
        sum(score) FILTER (shown_at = hour_start) / topics AS mood,
        sum(score) FILTER (shown_at < hour_start) / topics_before AS baseline,
        sum(score * score) / count(*) - (sum(score) / count(*)) ** 2 AS variance
    FROM hours JOIN shown USING (source)
    WHERE shown_at BETWEEN hour_start - INTERVAL 6 HOUR AND hour_start
    GROUP BY source, hour_start
)
SELECT source, hour_start, topics, mood, baseline,
    CASE WHEN topics >= 10 AND topics_before >= 10 AND variance > 0
        THEN (mood - baseline) / sqrt(variance * (1 / topics + 1 / topics_before)) END AS z,
    coalesce(abs(z) >= 2, false) AS is_shift
FROM compared
