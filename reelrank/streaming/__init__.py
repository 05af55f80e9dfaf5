"""Incremental table updates from streams of ratings, tags and requests."""
