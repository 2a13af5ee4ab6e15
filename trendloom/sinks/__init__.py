"""Data sinks: keyed Parquet tables, append-only folders and relational databases.

File sinks write to a hidden staging path and commit with a single rename, so readers never see
partial output. Like Spark's streaming checkpoints, they require a file system with atomic renames.
"""
