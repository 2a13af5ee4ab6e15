SELECT seq, coalesce(array_to_string(found, ' '), '') AS keywords,
    hits[1] AS pos_tokens, hits[2] AS neg_tokens
FROM (
    SELECT seq, @hit_counts AS hits, list_filter(
        @title_tokens, lambda t: list_contains(@positive_english || @negative_english, t)) AS found
    FROM trend_items
)
