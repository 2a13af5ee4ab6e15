"""Batch and streaming analytics for trending-topic feeds, built on PySpark."""

__version__ = "0.1.0"
