"""Tier periods imported from an external loyalty system.

Periods may overlap. The one with the latest start takes precedence, with ties broken by the highest period id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import parse_plain_int
from tillstar.operators.history import VALIDITY_COLUMNS, overlay_histories
from tillstar.operators.periods import (
    compute_coverage,
    resolve_overlaps,
    is_valid_period,
    merge_adjacent_periods,
)
from tillstar.operators.point_in_time import PointInTimeLookup


def _resolve_overlapping_periods(periods: DataFrame) -> DataFrame:
    return resolve_overlaps(
        periods.select("customer_id", "period_id", "tier", *VALIDITY_COLUMNS),
        "customer_id",
        "period_id",
    )


def repair_periods(periods: DataFrame, quarantine_path: str) -> DataFrame:
    """Return a non-overlapping SCD Type 2 tier history, writing invalid periods to `quarantine_path`."""
    periods.filter(~is_valid_period("customer_id")).write.mode("overwrite").parquet(
        quarantine_path
    )
    return merge_adjacent_periods(
        _resolve_overlapping_periods(periods), "customer_id", ["tier"]
    )


def with_imported_tier(orders: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the number of covering periods (`match_count`) and the effective `period_id` and `tier`, one row per order."""
    typed_periods = periods.withColumn(
        "customer_id", parse_plain_int(F.col("customer_id"))
    )
    timeline = overlay_histories(
        compute_coverage(typed_periods, "customer_id"),
        _resolve_overlapping_periods(typed_periods),
        ["customer_id"],
    )
    return (
        PointInTimeLookup(timeline, "customer_id", "order_date")
        .add_to(orders)
        .fillna({"match_count": 0})
    )
