-- Every member of every message, read as text in `content` and as a whole number in `whole`.
SELECT *,
    CASE kind WHEN 'string' THEN try(written ->> '$')
         WHEN 'null' THEN NULL ELSE written END AS content,
    CASE WHEN kind = 'null' OR written = '""' THEN 0
         WHEN kind = 'number' AND regexp_matches(written, '[eE]')
             THEN try_cast(trunc(try_cast(written AS DOUBLE)) AS BIGINT)
         WHEN kind = 'number' THEN try_cast(split_part(written, '.', 1) AS BIGINT)
         WHEN kind = 'string' AND regexp_full_match(content, '[+-]?[0-9]+')
             THEN try_cast(content AS BIGINT) END AS whole
FROM @json_members
