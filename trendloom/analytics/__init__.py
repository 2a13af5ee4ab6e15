"""Batch analytics for trending lists: rankings, heat, sentiment, topic spread and story clusters."""
