SELECT seq, @id_value AS id FROM trend_items
