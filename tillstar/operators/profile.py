"""Column and key profiling. Every profile pre-aggregates its counts map-side before shuffling."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillstar.functions.text import empty_as_null, is_missing
from tillstar.operators.joins import LookupTable, get_hot_key_threshold
from tillstar.sources.tables import create_literal_df


def profile_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the `total` row count and a `null_<column>` count per column, including empty strings."""
    dtypes = dict(rows.dtypes)
    missing = {
        name: is_missing(F.col(name)) if dtypes[name] == "string" else F.isnull(name)
        for name in columns
    }
    return rows.agg(
        F.count("*").alias("total"),
        *[F.count_if(missing[name]).alias(f"null_{name}") for name in columns],
    )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per string column with its missing, padded and distinct counts, maximum length and mode.

    Ties for the mode go to the smallest value. If the table is empty, each column gets a row with zero counts.
    """
    value = F.col("value")
    value_counts = _count_values(
        rows.select([empty_as_null(F.col(name)).alias(name) for name in columns])
    )
    most_frequent = F.min(
        F.when(
            value.isNotNull(),
            F.struct((-F.col("row_count")).alias("minus_count"), value),
        )
    )
    return _group_by_column(value_counts, columns).agg(
        F.sum("row_count").alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        _count_rows_where(value != F.trim(value)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["minus_count"], F.lit(0)).alias("top_count"),
    )


def compute_cardinalities(rows: DataFrame) -> DataFrame:
    """Return `column_name`, `row_count`, `null_count` and the exact `distinct_count` for each column, of any type.

    Multiple distinct counts in one aggregation would each hash a copy of the whole row. Unpivoting the columns of
    each data type hashes individual values instead.
    """
    dtypes = dict(rows.dtypes)
    cols_by_type = [
        [name for name in dtypes if dtypes[name] == dtype]
        for dtype in dict.fromkeys(dtypes.values())
    ]
    value_counts = [
        _count_values(rows.select(cols)).withColumn("value", F.isnotnull("value"))
        for cols in cols_by_type
    ]
    is_not_null = F.col("value")
    return _group_by_column(reduce(DataFrame.union, value_counts), rows.columns).agg(
        F.sum("row_count").alias("row_count"),
        _count_rows_where(~is_not_null).alias("null_count"),
        F.count_if(is_not_null).alias("distinct_count"),
    )


def _count_values(rows: DataFrame) -> DataFrame:
    """Return the `row_count` per `column_name` and `value`. All columns must have the same type."""
    long_df = rows.unpivot([], rows.columns, "column_name", "value")
    return long_df.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def _group_by_column(value_counts: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group value counts by column name, including columns that have no values."""
    zeros = create_literal_df(
        value_counts.sparkSession,
        [{"column_name": name, "row_count": 0} for name in columns],
    )
    return value_counts.unionByName(zeros, allowMissingColumns=True).groupBy(
        "column_name"
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("row_count")).otherwise(0))


def duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`. Null is treated as a regular value."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def find_orphan_keys(
    rows: DataFrame, parents: Mapping[str, DataFrame], *aggs: Column
) -> DataFrame:
    """Return `key_column`, `key_value` and `row_count` for non-missing string foreign keys with no parent row.

    `parents` maps each foreign key column to a table with a column of the same name. All columns are checked in one
    scan, and both sides are deduplicated before the join. `aggs` are additional aggregates over the input rows.
    """
    keys = ["key_column", "key_value"]
    long_df = rows.unpivot(
        [name for name in rows.columns if name not in parents], list(parents), *keys
    )
    key_counts = (
        long_df.filter(~is_missing(F.col("key_value")))
        .groupBy(keys)
        .agg(F.count("*").alias("row_count"), *aggs)
    )
    parent_keys = reduce(
        DataFrame.union,
        [df.select(F.lit(name), name).toDF(*keys) for name, df in parents.items()],
    )
    return (
        _flag_orphan_keys(key_counts, parent_keys.distinct(), "_unknown")
        .filter("_unknown")
        .drop("_unknown")
    )


def orphan_lookup(
    rows: DataFrame, column: str, parent_keys: DataFrame, flag_col: str
) -> LookupTable:
    """Build a lookup that flags rows whose non-null foreign key is not in the single-column `parent_keys` table.

    Only distinct keys are joined to the parent. Orphans are usually rare, in which case the lookup is broadcast and
    the input is not shuffled.
    """
    key_counts = (
        rows.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("_rows"))
    )
    is_hot = F.col("_rows") > get_hot_key_threshold(rows.sparkSession)
    flags = _flag_orphan_keys(
        key_counts, parent_keys.toDF(column).distinct(), flag_col
    ).filter(F.col(flag_col) | is_hot)
    return LookupTable(flags, [column], row_count="_rows")


def _flag_orphan_keys(
    key_counts: DataFrame, parent_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Flag orphans with a left join, since an anti join would be pushed below the aggregation onto the skewed rows."""
    joined = key_counts.join(
        parent_keys.withColumn("_known", F.lit(True)), parent_keys.columns, "left"
    )
    return joined.withColumn(flag_col, F.isnull("_known")).drop("_known")
