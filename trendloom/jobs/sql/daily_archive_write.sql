SELECT seq, @crawl_day_value AS crawl_day, crawled_at, source, e.* EXCLUDE (seq)
FROM @distinct_items JOIN (SELECT DISTINCT * FROM @enrich_items) e USING (seq)
