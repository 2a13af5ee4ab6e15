WITH postings AS (
    SELECT title, len(terms) AS n, unnest(terms) AS term
    FROM (SELECT title, @title_terms AS terms FROM trend_items GROUP BY title)
)
SELECT a.title AS title_a, b.title AS title_b, count(*)::INT AS shared,
    (a.n + b.n - shared)::INT AS combined, shared / combined AS similarity
FROM postings a JOIN postings b ON a.term = b.term AND a.title < b.title
GROUP BY a.title, b.title, a.n, b.n HAVING 5 * shared >= 3 * combined
