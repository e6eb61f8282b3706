"""Data quality checks on orders: the quality gate applied before staging, and related diagnostic reports."""
