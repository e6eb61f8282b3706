"""Queries that incrementally update stored tables."""
