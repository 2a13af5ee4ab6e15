SELECT source, time_bucket(INTERVAL 1 MINUTE, crawled_at) - to_minutes(age) AS window_start,
    count(*) AS sightings, sum(heat)::DECIMAL(38, 0) AS heat_sum,
    sum(if(score < 0, heat, 0))::DECIMAL(38, 0) AS negative_heat
FROM (
    SELECT *, @heat_value AS heat, @score_value AS score, unnest(range(10)) AS age
    FROM @distinct_items
)
WHERE source IS NOT NULL GROUP BY source, window_start
HAVING sightings >= 20 AND heat_sum > 0 AND 4 * negative_heat >= heat_sum
