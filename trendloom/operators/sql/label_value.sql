['NEGATIVE', 'NEUTRAL', 'POSITIVE'][@score_value + 2]
