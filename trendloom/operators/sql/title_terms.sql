list_distinct(
    list_transform(regexp_extract_all(title, '[A-Za-z0-9_]+'), lambda word: lower(word))
    || flatten(list_transform(
        regexp_extract_all(title, '[\x{4E00}-\x{9FFF}]+'),
        lambda run: list_transform(range(1, length(run)), lambda i: substr(run, i, 2)))))
