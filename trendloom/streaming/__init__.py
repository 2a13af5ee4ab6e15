"""Structured Streaming jobs.

Every `start_...` function takes input streams, output paths and a progress folder for checkpoints
and state, and returns the running query. When restarted with the same folders, a job resumes
without data loss or duplicates. An `output` is an append-only folder, read with `load_appended`;
a `target` is a keyed table, read with `load_table`.

By default no job has a watermark, so arbitrarily late rows are processed. Jobs with large state in
Spark's state store accept `max_lateness`, which drops rows past that limit and bounds the state.
"""
