SELECT seq, coalesce(array_to_string(found, ' '), '') AS keywords,
    hits[3] AS pos_substrings, hits[4] AS neg_substrings
FROM (
    SELECT seq, @hit_counts AS hits, list_filter(
        @positive_chinese || @negative_chinese, lambda word: contains(title, word)) AS found
    FROM trend_items
)
