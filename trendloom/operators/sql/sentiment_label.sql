SELECT seq, title, @label_value AS sentiment_label FROM trend_items
