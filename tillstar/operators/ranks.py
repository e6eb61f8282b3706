"""Exact ranks and medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.filters import drop_null_rows
from tillstar.operators.history import running_window
from tillstar.operators.joins import join_null_safe
from tillstar.sources.scratch import materialize


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Count equal (`ties`), smaller (`below`) and total (`group_rows`) rows per group and distinct non-null value.

    A window partitioned by group would sort the whole group in one task. Instead, the distinct values are
    range-partitioned into similarly sized partitions, each partition is ranked independently, and only the partition
    totals are accumulated across a group. Use `weight` when one input row represents several rows.
    """
    value_counts = (
        drop_null_rows(df, value_col)
        .groupBy(*keys, value_col)
        .agg(F.sum(F.lit(weight)).alias("ties"))
    )
    ranges = materialize(
        value_counts.repartitionByRange(*keys, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*keys)
    range_totals = ranges.groupBy(*keys, "_range").agg(F.sum("ties").alias("total"))
    offsets = range_totals.select(
        *keys,
        "_range",
        (
            F.sum("total").over(running_window(group_window.orderBy("_range")))
            - F.col("total")
        ).alias("_offset"),
        F.sum("total").over(group_window).alias("group_rows"),
    )

    cumulative_window = running_window(
        Window.partitionBy(*keys, "_range").orderBy(value_col)
    )
    rows_below = (
        F.col("_offset") + F.sum("ties").over(cumulative_window) - F.col("ties")
    )
    with_offsets = join_null_safe(ranges, offsets, [*keys, "_range"], "inner")
    return with_offsets.select(
        *keys, value_col, "ties", rows_below.alias("below"), "group_rows"
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute `median` and `group_rows` over each group's non-null values. Even counts average the middle two."""
    twice_below = 2 * F.col("below")
    group_rows = F.col("group_rows")
    is_middle_value = (twice_below <= group_rows) & (
        twice_below + 2 * F.col("ties") >= group_rows
    )
    middle_values = compute_value_ranks(df, keys, value_col).filter(is_middle_value)
    return middle_values.groupBy(*keys, "group_rows").agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )
