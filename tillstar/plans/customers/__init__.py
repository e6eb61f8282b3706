"""Queries for customer history and identity resolution."""
