SELECT seq, @event_time_value AS event_time,
    first_crawled NOT BETWEEN 1 AND 9223372036854775 AS used_clock
FROM trend_items
