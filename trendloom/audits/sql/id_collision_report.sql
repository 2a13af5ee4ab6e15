SELECT id, title, rank_num, count(*) OVER w AS pairs, count(DISTINCT seq) AS sightings,
    min(seq) = min(min(seq)) OVER w AS gives_title, max(seq) = max(max(seq)) OVER w AS gives_values
FROM @enrich_items GROUP BY id, title, rank_num
WINDOW w AS (PARTITION BY id)
QUALIFY pairs > 1
