-- Full Unicode lower-casing turns a dotted capital I into an i and a combining dot. DuckDB's drops
-- the dot, which would join two tokens.
regexp_extract_all(lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+')
