SELECT seq, hits[1] AS pos_tokens, hits[2] AS neg_tokens, hits[3] AS pos_substrings,
    hits[4] AS neg_substrings, @score_value AS sentiment_score, @label_value AS sentiment_label
FROM (SELECT *, @hit_counts AS hits FROM trend_items)
