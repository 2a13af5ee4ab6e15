WITH shown AS (
    SELECT hot_count, count(DISTINCT seq) AS sightings, @heat_value AS heat,
        regexp_extract(
            replace(hot_count, ',', ''),
            '([0-9]+(?:\.[0-9]{1,8})?)[0-9]* *([万亿]?)',
            ['number', 'unit']) AS part
    FROM trend_items WHERE hot_count IS NOT NULL GROUP BY hot_count
)
SELECT hot_count, sightings, heat,
    try(floor(part.number::DECIMAL(28, 8)
        * CASE part.unit WHEN '万' THEN 10000 WHEN '亿' THEN 100000000 ELSE 1 END)::BIGINT)
        AS shown_heat,
    coalesce(shown_heat <> heat, false) AS misread
FROM shown
