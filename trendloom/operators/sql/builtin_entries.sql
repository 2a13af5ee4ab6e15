SELECT unnest(@positive_english || @positive_chinese) AS term, 1 AS polarity
UNION ALL
SELECT unnest(@negative_english || @negative_chinese), -1
