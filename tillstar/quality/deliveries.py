"""Delivery-level checks: file structure, partition consistency, row volume and arrival delay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.lines import is_non_blank, split_fields
from tillstar.operators.calendar import (
    date_sequence,
    fill_missing_days,
    materialize_with_date_ranges,
)
from tillstar.operators.filters import drop_null_rows
from tillstar.operators.history import running_window
from tillstar.schemas import PARTITION_COLUMNS, ORDER_COLUMNS
from tillstar.sources.landing import (
    DEPOT_FILE_GLOB,
    is_order_file,
    with_partition_values,
)


def audit_files(lines: DataFrame, pattern: str = DEPOT_FILE_GLOB) -> DataFrame:
    """Validate each file before loading, using the output of `read_lines` or `read_archived_lines`.

    `status` is the first match among 'ignored' (path does not match the pattern), 'empty', 'bad_header', 'no_rows'
    and 'ok'. `data_lines` counts the rows that a load would read; `short_lines` and `long_lines` count those
    with too few or too many fields.
    """
    line = F.col("line")
    field_count = F.col("width")
    expected_count = len(ORDER_COLUMNS)
    with_field_counts = lines.withColumn(
        "width", F.when(is_non_blank(line), F.size(split_fields(line)))
    )

    def get_header_value(value: Column) -> Column:
        return F.min_by(value, F.when(field_count.isNotNull(), F.col("position")))

    line_checks = {
        "data_lines": field_count > 0,
        "short_lines": field_count < expected_count,
        "long_lines": field_count > expected_count,
    }
    file_stats = with_field_counts.groupBy("file_path").agg(
        get_header_value(line == ",".join(ORDER_COLUMNS)).alias("has_right_header"),
        *[
            (F.count_if(check) - get_header_value(check).cast("int")).alias(name)
            for name, check in line_checks.items()
        ],
    )
    status = (
        F.when(~is_order_file(F.col("file_path"), pattern), "ignored")
        .when(F.col("has_right_header").isNull(), "empty")
        .when(~F.col("has_right_header"), "bad_header")
        .when(F.col("data_lines") == 0, "no_rows")
        .otherwise("ok")
    )
    is_skipped = F.col("status").isin("ignored", "empty")
    counts = [
        F.when(is_skipped, 0).otherwise(F.col(name)).alias(name) for name in line_checks
    ]
    return file_stats.withColumn("status", status).select(
        "file_path", "status", *counts
    )


def count_partition_mismatches(scanned_orders: DataFrame) -> DataFrame:
    """Count files, rows, and rows with a mismatched channel or date per landing partition, across all depots."""
    by_partition = with_partition_values(scanned_orders).groupBy(
        "folder_date", "folder_channel"
    )
    return by_partition.agg(
        F.count_distinct("source_file").alias("file_count"),
        F.count("*").alias("row_count"),
        F.count_if(F.col("channel") != F.col("folder_channel")).alias(
            "other_channel_rows"
        ),
        F.count_if(F.col("order_date") != F.col("folder_date")).alias(
            "other_date_rows"
        ),
    )


def check_delivery_volumes(
    raw_orders: DataFrame, lookback_weeks: int = 4, tolerance: float = 2.0
) -> DataFrame:
    """Compare the row count of each expected day and channel with the same weekday in previous weeks.

    `usual_rows` is the median row count of those earlier deliveries. `status` is 'missing' if there are no rows,
    'low' or 'high' if the count is off by more than a factor of `tolerance`, and 'ok' otherwise.
    """
    row_counts = raw_orders.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count")
    )
    partitions, date_range = materialize_with_date_ranges(row_counts, "landing_date")
    channels = partitions.select("landing_channel").distinct()
    expected_partitions = fill_missing_days(
        partitions, channels, "landing_date", date_sequence(*date_range), ["row_count"]
    )

    weekday_window = Window.partitionBy(
        "landing_channel", F.weekday("landing_date")
    ).orderBy("landing_date")
    volumes = expected_partitions.withColumn(
        "usual_rows",
        F.percentile("row_count", 0.5).over(
            weekday_window.rowsBetween(-lookback_weeks, -1)
        ),
    )
    actual = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(actual == 0, "missing")
        .when(actual < baseline / tolerance, "low")
        .when(actual > baseline * tolerance, "high")
        .otherwise("ok")
    )
    return volumes.select(*PARTITION_COLUMNS, actual, baseline, status.alias("status"))


def compute_arrival_delays(orders: DataFrame) -> DataFrame:
    """Summarize the days from order to landing per order date. `delay_95` is the 95th percentile delay."""
    delay, count = F.col("delay"), F.col("count")
    dated_orders = drop_null_rows(orders, "order_date")
    histogram = dated_orders.groupBy(
        "order_date", F.datediff("landing_date", "order_date").alias("delay")
    ).count()
    date_window = Window.partitionBy("order_date")
    reaches_p95 = 100 * F.sum(count).over(
        running_window(date_window.orderBy(delay))
    ) >= 95 * F.sum(count).over(date_window)

    def count_orders_if(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return (
        histogram.withColumn("mostly_arrived", reaches_p95)
        .groupBy("order_date")
        .agg(
            F.sum(count).alias("order_count"),
            count_orders_if(delay < 0).alias("early_orders"),
            count_orders_if(delay == 0).alias("same_day_orders"),
            count_orders_if(delay > 0).alias("late_orders"),
            F.max(delay).alias("max_delay"),
            F.min(F.when(F.col("mostly_arrived"), delay)).alias("delay_95"),
        )
    )
