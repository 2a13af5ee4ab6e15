WITH RECURSIVE titles AS (
    SELECT title, count(DISTINCT seq) AS seen, @score_value AS score
    FROM trend_items WHERE title IS NOT NULL GROUP BY title
), links AS MATERIALIZED (
    SELECT unnest([title_a, title_b]) AS title, unnest([title_b, title_a]) AS other
    FROM @reworded_title_pairs
), reached(title, origin) AS (
    SELECT title, title FROM titles
    UNION
    SELECT other, origin FROM reached JOIN links USING (title) WHERE origin < other
)
SELECT title, story, count(*) OVER w AS story_titles,
    (sum(seen) OVER w)::BIGINT AS story_sightings,
    sum(seen * score) OVER w / sum(seen) OVER w AS story_mood
FROM titles JOIN (SELECT title, min(origin) AS story FROM reached GROUP BY title) USING (title)
WINDOW w AS (PARTITION BY story)
