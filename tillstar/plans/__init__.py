"""Predefined queries: functions that take a Spark session and an input data directory and return a DataFrame.

Each subpackage defines its queries in `queries.py`. The adjacent `.sql` files are independent reference
implementations in DuckDB SQL, and the tests compare the two. Queries that run a job give it scratch directories.
"""
