WITH judged AS (
    SELECT title, human_label = 'POSITIVE' AS is_positive
    FROM title_labels WHERE title IS NOT NULL AND human_label IN ('POSITIVE', 'NEGATIVE')
), totals AS (
    SELECT count(*) FILTER (is_positive) AS p, count(*) FILTER (NOT is_positive) AS n FROM judged
), counts AS (
    SELECT term AS title, count(*) FILTER (is_positive) AS pos_rows,
        count(*) FILTER (NOT is_positive) AS neg_rows
    FROM (SELECT is_positive, unnest(@title_terms) AS term FROM judged)
    GROUP BY term HAVING count(*) >= 3
), odds AS (
    SELECT *, (pos_rows + 1) * (n + 2) AS above, (neg_rows + 1) * (p + 2) AS below
    FROM counts, totals
)
SELECT title AS term, sign(above - below)::INT AS polarity, pos_rows, neg_rows,
    ln(above / below) AS weight
FROM odds WHERE (above >= 3 * below OR below >= 3 * above) AND list_sum(@hit_counts) = 0
