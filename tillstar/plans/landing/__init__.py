"""Queries on landing files and folders."""
