SELECT seq, @id_value AS id, rank_num, title, @heat_value AS hot_count,
    @score_value AS sentiment_score, @label_value AS sentiment_label,
    @event_time_value AS event_time
FROM trend_items
