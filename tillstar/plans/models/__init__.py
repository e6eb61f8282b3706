"""Queries that train models on historical orders."""
