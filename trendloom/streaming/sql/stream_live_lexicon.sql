WITH entries AS @lexicon_entries,
items AS (SELECT seq, title, sent_at FROM @parse_items JOIN feed_messages USING (seq)),
titles AS (SELECT DISTINCT title FROM items),
hits AS (
    SELECT title, polarity, since
    FROM titles JOIN entries ON is_ideographic AND contains(title, term)
    UNION ALL
    SELECT title, polarity, since
    FROM (SELECT title, unnest(@title_tokens) AS term FROM titles) JOIN entries USING (term)
)
SELECT seq, (count(*) FILTER (polarity = 1))::INT AS pos_hits,
    (count(*) FILTER (polarity = -1))::INT AS neg_hits,
    ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][sign(pos_hits - neg_hits) + 2] AS sentiment_label
FROM items LEFT JOIN hits ON items.title = hits.title AND since <= epoch_us(sent_at)
GROUP BY seq
