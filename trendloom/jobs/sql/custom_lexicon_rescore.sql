WITH entries AS @lexicon_entries, hits AS (
    SELECT id, polarity FROM stored_topics JOIN entries ON is_ideographic AND contains(title, term)
    UNION ALL
    SELECT id, polarity
    FROM (SELECT id, unnest(@title_tokens) AS term FROM stored_topics) JOIN entries USING (term)
), scored AS (
    SELECT id, sentiment_score AS old_score, sentiment_label AS old_label,
        (count(*) FILTER (polarity = 1))::INT AS pos_hits,
        (count(*) FILTER (polarity = -1))::INT AS neg_hits
    FROM stored_topics LEFT JOIN hits USING (id) GROUP BY ALL
)
SELECT id, pos_hits, neg_hits, sign(pos_hits - neg_hits)::INT AS sentiment_score,
    ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][sentiment_score + 2] AS sentiment_label,
    sentiment_score <> old_score OR sentiment_label <> old_label AS changed
FROM scored
