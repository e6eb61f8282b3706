"""Reports on typed orders. Each pre-aggregates by day or key and computes its results from those aggregates."""
