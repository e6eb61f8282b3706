"""Filters that avoid predicate pushdown, for expensive columns such as values parsed from strings.

The optimizer pushes a plain `where` below the projection that defines its columns. A scan cannot use a predicate on
parsed values, so the pushdown only causes each value to be parsed twice. These filters are not pushed down.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows that satisfy the condition, without predicate pushdown."""
    singleton_or_null = F.when(condition, F.array(F.lit(True)))
    return df.withColumn("_kept", F.explode(singleton_or_null)).drop("_kept")


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows that have a null in any of the given columns."""
    return filter_rows(df, reduce(and_, map(F.isnotnull, columns)))
