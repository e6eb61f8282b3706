"""Week-over-week drift in the distribution of column values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import week_start
from tillstar.sources.scratch import materialize


def compute_weekly_drift(
    df: DataFrame, date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute distribution drift per string column and `week`, for weeks whose previous week also has rows.

    `drift` is the total variation distance from the previous week: 0 for identical distributions and 1 if they have
    no value in common. `rising_value` is the value whose share increased most, and `gain` is that increase. Ties go
    to the smallest value. Null is treated as a regular value.
    """
    long_df = df.withColumn("week", week_start(F.col(date_col))).unpivot(
        "week", list(columns), "column_name", "value"
    )
    weekly_counts = materialize(long_df.groupBy(long_df.columns).count())
    curr = F.col("now")
    prev = F.col("before")
    count = F.col("count")
    current_counts = weekly_counts.withColumns({"now": count, "before": F.lit(0)})
    lagged_counts = weekly_counts.withColumns(
        {"week": F.date_add("week", 7), "now": F.lit(0), "before": count}
    )
    combined = current_counts.union(lagged_counts)

    keys = ["week", "column_name"]
    sums = [F.sum(curr).alias("now"), F.sum(prev).alias("before")]
    # One row per calendar week and column, so the broadcast size is independent of the input row count.
    totals = (
        combined.groupBy(keys)
        .agg(*sums)
        .filter((curr > 0) & (prev > 0))
        .toDF(*keys, "row_count", "earlier_rows")
    )
    value_counts = (
        combined.groupBy(*keys, "value").agg(*sums).join(F.broadcast(totals), keys)
    )

    curr_total = F.col("row_count").cast("double")
    prev_total = F.col("earlier_rows").cast("double")
    scaled_gain = curr * prev_total - prev * curr_total
    top_gainer = F.min(F.struct((-scaled_gain).alias("loss"), "value"))
    return value_counts.groupBy(totals.columns).agg(
        (F.sum(F.abs(scaled_gain)) / (2 * curr_total * prev_total)).alias("drift"),
        top_gainer["value"].alias("rising_value"),
        (F.max(scaled_gain) / (curr_total * prev_total)).alias("gain"),
    )
