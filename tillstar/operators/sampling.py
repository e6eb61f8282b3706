"""Deterministic random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import LookupTable

_MANTISSA = 2**53


def stratified_sample(
    df: DataFrame, group_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to `size` rows per group without replacement, adding `sample_no` and `group_rows`.

    Each row gets an exponentially distributed sort key, and the rows with the smallest keys are selected. Keys derive
    from a hash of the seed and the row's values, so the sample is independent of input order and partitioning.
    Duplicate rows are separate candidates but need no row numbering: the keys of n copies are generated as order
    statistics, by summing exponential gaps with rates n, n - 1, and so on. Only hashes are shuffled; a second scan
    fetches the selected rows.
    """
    value_cols = [name for name in df.columns if name not in group_cols]
    hash_inputs = [
        expr for name in df.columns for expr in (F.isnull(name), F.col(name))
    ]
    hashed_df = df.withColumns(
        {
            "_group": F.struct(*group_cols),
            "_hash": F.xxhash64(F.lit(seed), *hash_inputs),
        }
    )
    copies = F.col("copies")

    def draw_gap(copy_no: Column) -> Column:
        uniform = (
            F.pmod(F.xxhash64("_hash", copy_no), F.lit(_MANTISSA)) + 1
        ) / _MANTISSA
        return -F.log(uniform) / (copies - copy_no + 1)

    def take_smallest(candidates_df: DataFrame, sort_key: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("_group").orderBy("arrival", "_hash")
        )
        ranked_df = candidates_df.withColumn("arrival", sort_key).withColumn(
            "sample_no", rank
        )
        return ranked_df.filter(F.col("sample_no") <= size)

    top_df = take_smallest(
        hashed_df.groupBy("_group", "_hash").agg(F.count("*").alias("copies")),
        draw_gap(F.lit(1)),
    )
    copy_numbers = F.sequence(F.lit(1), F.least(copies, F.lit(size)).cast("int"))
    sort_key = F.aggregate(
        F.sequence(F.lit(1), "copy_no"),
        F.lit(0.0),
        lambda acc, copy_no: acc + draw_gap(copy_no),
    )
    selected_df = take_smallest(
        top_df.withColumn("copy_no", F.explode(copy_numbers)), sort_key
    )
    ranks_df = selected_df.groupBy("_group", "_hash").agg(
        F.collect_list("sample_no").alias("_places")
    )

    row = F.when(F.col("_places").isNotNull(), F.struct(*value_cols)).alias("_row")
    counts_df = (
        LookupTable(ranks_df, ["_group", "_hash"])
        .add_to(hashed_df)
        .groupBy(*group_cols, "_places", row)
        .count()
    )
    totals_df = counts_df.withColumn(
        "group_rows", F.sum("count").over(Window.partitionBy(*group_cols))
    )
    return totals_df.select(
        *group_cols, F.explode("_places").alias("sample_no"), "group_rows", "_row.*"
    )
