"""Structured Streaming versions of the rating fact and the per-movie statistics."""
