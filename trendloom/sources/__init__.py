"""Data sources: Parquet tables, the Kafka log, file directories and replays."""
