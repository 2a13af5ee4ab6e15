make_timestamp(epoch_us(crawled_at))::DATE
