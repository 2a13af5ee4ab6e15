WITH titles AS (
    SELECT title, count(DISTINCT seq) AS sightings,
        list_transform(string_split(title, ''), lambda c:
            CASE WHEN unicode(c) BETWEEN 65281 AND 65374
                THEN chr(unicode(c) - 65248) ELSE c END) AS narrow
    FROM trend_items WHERE title IS NOT NULL GROUP BY title
), plain AS (
    SELECT title, sightings, regexp_replace(
        array_to_string(list_transform(narrow, lambda c: if(unicode(c) < 128, lower(c), c)), ''),
        '[# \t\r\n\x{3000}]', '', 'g') AS plain_form
    FROM titles
)
SELECT title, plain_form, sightings, count(*) OVER (PARTITION BY plain_form) AS spellings,
    first_value(title) OVER (PARTITION BY plain_form ORDER BY sightings DESC, title) AS main_title
FROM plain WHERE plain_form <> '' QUALIFY spellings > 1
