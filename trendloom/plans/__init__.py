"""Reusable DataFrame patterns that tolerate data skew."""
