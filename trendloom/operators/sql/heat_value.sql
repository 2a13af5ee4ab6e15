coalesce(try_cast(regexp_replace(hot_count, '[^0-9]', '', 'g') AS BIGINT), 0)
