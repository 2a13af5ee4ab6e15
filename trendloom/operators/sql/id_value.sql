printf('%x', list_reduce(
    flatten(list_transform(
        list_transform(
            string_split(coalesce(title, 'null') || '#' || rank_num, ''),
            lambda c: unicode(c)::BIGINT),
        lambda p: CASE WHEN p < 65536 THEN [p]
                       ELSE [55296 + (p - 65536) // 1024, 56320 + (p - 65536) % 1024] END)),
    lambda h, u: (h * 31 + u) % 4294967296))
