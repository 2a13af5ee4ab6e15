"""Data quality audits for the message log, crawls, topic table and keyword lists."""
