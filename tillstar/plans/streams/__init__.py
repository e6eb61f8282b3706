"""Queries that replay the input tables through the streaming jobs."""
