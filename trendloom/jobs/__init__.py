"""Batch jobs that write tables: rebuilding, merging, migrating, rescoring and archiving."""
