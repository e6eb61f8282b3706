"""Build a star schema from order files, with data quality checks and dimensional modelling on Spark."""

__version__ = "0.1.0"
