WITH titles AS (
    SELECT title, count(DISTINCT seq) AS seen, @title_tokens AS tokens
    FROM trend_items WHERE title IS NOT NULL GROUP BY title
), hits AS (
    SELECT title, seen, term,
        polarity * CASE WHEN unicode(term) < 128 THEN len(list_filter(tokens, lambda t: t = term))
                        ELSE contains(title, term)::INT END AS effect
    FROM titles, @builtin_entries
), judged AS (
    SELECT *, sum(effect) OVER (PARTITION BY title) AS balance FROM hits WHERE effect <> 0
)
SELECT term AS entry, polarity, count(title) AS titles,
    coalesce(sum(seen), 0)::BIGINT AS sightings,
    count(*) FILTER (sign(balance) <> sign(balance - effect)) AS decisive
FROM @builtin_entries LEFT JOIN judged USING (term) GROUP BY term, polarity
