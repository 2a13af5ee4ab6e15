WITH names AS (SELECT unnest(['NEGATIVE', 'NEUTRAL', 'POSITIVE']) AS name),
cells AS (SELECT h.name AS human_label, k.name AS keyword_label FROM names h, names k),
judged AS (SELECT *, @label_value AS keyword_label FROM title_labels WHERE title IS NOT NULL)
SELECT human_label, keyword_label, count(label_id) AS judgements,
    judgements / nullif(sum(judgements) OVER (PARTITION BY human_label), 0) AS share_of_human,
    judgements / nullif(sum(judgements) OVER (PARTITION BY keyword_label), 0) AS share_of_keyword
FROM cells LEFT JOIN judged USING (human_label, keyword_label)
GROUP BY human_label, keyword_label
