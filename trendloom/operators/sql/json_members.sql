-- The top-level members of every message that starts with a valid JSON object, as written.
-- An empty object has one row with a null name.
WITH lexed AS (
    SELECT seq, regexp_extract_all(
        msg_value,
        '"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"|[-+.0-9A-Za-z]+|[^ \t\r\n]')
        AS tokens
    FROM feed_messages
), tokens AS (
    SELECT seq, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n
    FROM lexed WHERE tokens[1] = '{'
), nested AS (
    SELECT *,
        sum((token IN ('{', '['))::INT - (token IN ('}', ']'))::INT) OVER w AS depth,
        lead(token) OVER w AS next_token, lead(token, 2) OVER w AS token_after
    FROM tokens WINDOW w AS (PARTITION BY seq ORDER BY n)
), object_tokens AS (
    SELECT * FROM nested QUALIFY n <= min(n) FILTER (depth = 0) OVER (PARTITION BY seq)
), valid AS (
    SELECT seq FROM object_tokens GROUP BY seq
    HAVING json_valid(string_agg(token, ' ' ORDER BY n))
        AND NOT bool_or(token = ',' AND next_token IN ('}', ']'))
        AND bool_and(regexp_full_match(
            token, '".*"|[][{}:,]|true|false|null|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
), members AS (
    SELECT seq, try(token ->> '$') AS name, arg_max(token_after, n) AS written
    FROM object_tokens WHERE depth = 1 AND next_token = ':' GROUP BY ALL
)
SELECT seq, name, written,
    CASE WHEN written[1] = '"' THEN 'string' WHEN written = '{' THEN 'object'
         WHEN written = '[' THEN 'array' WHEN written = 'null' THEN 'null'
         WHEN written IN ('true', 'false') THEN 'boolean' ELSE 'number' END AS kind
FROM valid LEFT JOIN members USING (seq)
