"""Queries that build the star schema."""
