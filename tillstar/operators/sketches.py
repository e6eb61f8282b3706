"""Approximate aggregations using fixed-size, mergeable sketches built in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.text import is_missing

# Log2 of the HyperLogLog register count: at most 16 KiB per sketch, for a standard error of 0.8%.
DISTINCT_PRECISION = 14

# KLL sketches of this size take at most 100 KiB each and have a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4_000

# Table-wide sketches are first merged into this many groups, so no single task receives a sketch from every partition.
_FIRST_LEVEL_GROUPS = 256


def distinct_sketch(
    column: Column | str, precision: int = DISTINCT_PRECISION
) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(column, precision)


def distinct_estimate(sketch_col: str, over: WindowSpec | None = None) -> Column:
    """Merge the HyperLogLog sketches of a group or window frame and estimate the distinct count."""
    union = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(union.over(over) if over else union)


def approx_quantiles(column: str, probabilities: Sequence[float]) -> Column:
    """Aggregate a double column into an array of approximate quantiles, one per probability."""
    sketch = F.kll_sketch_agg_double(column, QUANTILE_SKETCH_SIZE)
    return F.kll_sketch_get_quantile_double(sketch, F.lit(list(probabilities)))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find the heavy hitters in string columns, returned as `key_column`, `key_value` and `row_estimate`.

    Every non-missing value found in at least `share` of the rows is reported, and none below half that share. The
    sketches track enough values to keep the count error below a quarter of `share`, regardless of row order.
    """
    top_k = int(2 / share) + 1
    max_items_tracked = F.lit(10 * top_k)

    def build_sketch(name: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", F.col(name), max_items_tracked
        ).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged_sketch = F.call_function(
            "approx_top_k_combine", F.col(name), max_items_tracked
        )
        return F.call_function(
            "approx_top_k_estimate", merged_sketch, F.lit(top_k)
        ).alias(name)

    grouped = df.groupBy(F.spark_partition_id() % _FIRST_LEVEL_GROUPS)
    sketches_df = grouped.agg(F.count("*").alias("_total"), *map(build_sketch, columns))
    # Group by a constant: without a grouping key, a task could be asked to combine zero sketches, which fails.
    top_k_df = sketches_df.groupBy(F.lit(True)).agg(
        F.sum("_total").alias("_total"), *map(estimate_top_k, columns)
    )
    unpivoted_df = top_k_df.unpivot("_total", list(columns), "key_column", "top")
    estimates_df = unpivoted_df.select(
        "_total", "key_column", F.inline("top").alias("key_value", "row_estimate")
    )
    is_frequent = F.col("row_estimate") >= 0.75 * share * F.col("_total")
    return estimates_df.filter(is_frequent & ~is_missing(F.col("key_value"))).drop(
        "_total"
    )
