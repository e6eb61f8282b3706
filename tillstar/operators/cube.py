"""Cube aggregation with an exact distinct count."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.bits import bit_mask, word_index


def cube_with_distinct(
    df: DataFrame, dimensions: Sequence[str], id_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute sums and `distinct_ids`, the distinct count of non-null integer IDs, for every subset of dimensions.

    `rolled_up` is the grouping ID: one bit per rolled-up dimension, with the first dimension as the highest bit.

    A plain distinct count would shuffle every ID once per grouping set. Instead, each block of 64 consecutive IDs is
    packed into one bitmap word, and subtotals are aggregated from the finest-grain bitmaps rather than the input rows.
    """
    id_value = F.col(id_col)
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    grouped = df.groupBy(word_index(id_value).alias("word"), *dimensions)
    base_bitmaps = grouped.agg(F.bit_or(bit_mask(id_value)).alias("bits"), *sum_exprs)

    grouping_sets = [
        ["word", *dims]
        for size in range(len(dimensions) + 1)
        for dims in combinations(dimensions, size)
    ]
    cube_bitmaps = base_bitmaps.groupingSets(grouping_sets, "word", *dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.bit_or("bits").alias("bits"),
        *sum_exprs
    )
    distinct_ids = F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).alias(
        "distinct_ids"
    )
    return cube_bitmaps.groupBy("rolled_up", *dimensions).agg(distinct_ids, *sum_exprs)
