"""Data quality queries on orders."""
