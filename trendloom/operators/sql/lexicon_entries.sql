SELECT term, polarity, min(coalesce(epoch_us(added_at), -9223372036854775807)) AS since,
    regexp_matches(term, '[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3134A}]')
        AS is_ideographic
FROM (
    SELECT * FROM lexicon_terms WHERE term <> '' AND polarity IN (1, -1)
    UNION ALL BY NAME SELECT * FROM @builtin_entries
)
GROUP BY term, polarity
