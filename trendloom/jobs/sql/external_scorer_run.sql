WITH scored AS (
    SELECT title,
        if(length(title) > 200, @score_value, length(title) % 3 - 1)::INT AS score,
        CASE WHEN length(title) > 200 THEN 'FALLBACK'
             WHEN title IN (SELECT title FROM stored_topics) THEN 'KEPT'
             ELSE 'ASKED' END AS scored_by
    FROM (SELECT DISTINCT title FROM trend_items WHERE title != '')
)
SELECT title, score, ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][score + 2] AS label, scored_by FROM scored
