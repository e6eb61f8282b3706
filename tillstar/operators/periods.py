"""Operations on manually maintained validity periods, which may contain overlaps, duplicates or gaps.

A period has a key, `valid_from` and `valid_to`. Both bounds are inclusive, and a null `valid_to` is open-ended.
Periods are never self-joined or exploded into days. They are aggregated by their dates first, so the number of rows
per key is bounded by the date range.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.history import (
    VALIDITY_COLUMNS,
    get_attribute_columns,
    is_current_flag,
    running_window,
)
from tillstar.operators.joins import LookupTable
from tillstar.operators.keyed import last_per_key
from tillstar.sources.scratch import materialize

_OPEN_END_DAY = 2**40


def is_valid_period(key: str) -> Column:
    """Check that a period has a key and a start date and does not end before it starts. The result is never null."""
    is_ordered = F.coalesce(F.col("valid_to") >= F.col("valid_from"), F.lit(True))
    return F.col(key).isNotNull() & F.col("valid_from").isNotNull() & is_ordered


def _first_day() -> Column:
    return F.unix_date("valid_from").cast("bigint")


def _last_day() -> Column:
    return F.coalesce(F.unix_date("valid_to"), F.lit(_OPEN_END_DAY))


def audit(periods: DataFrame, key: str) -> DataFrame:
    """Compute data quality counts per non-null key, showing whether facts can be safely joined to its periods.

    `periods`, `unusable` and `wrong_flags` (`is_current` inconsistent with `valid_to`) are computed over all rows.
    `open_periods`, `overlapping_periods` and `gap_days` (uncovered days before the last start) use only valid periods.
    """
    is_valid = is_valid_period(key)
    keyed_periods = periods.filter(F.col(key).isNotNull())
    start_stats = keyed_periods.groupBy(
        key, F.when(is_valid, _first_day()).alias("first")
    ).agg(
        F.count("*").alias("periods"),
        F.count_if(~is_valid).alias("unusable"),
        F.count_if(~F.col("is_current").eqNullSafe(is_current_flag())).alias(
            "wrong_flags"
        ),
        F.count_if(is_valid & F.col("valid_to").isNull()).alias("open_periods"),
        F.max(F.when(is_valid, _last_day())).alias("last"),
    )

    window = Window.partitionBy(key).orderBy("first")
    start = F.col("first")
    end = F.col("last")
    period_count = F.col("periods")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    has_overlap = (
        (period_count > 1)
        | (prev_max_end >= start)
        | (F.lead(start).over(window) <= end)
    )
    metrics = {
        "overlapping_periods": F.when(
            start.isNotNull() & has_overlap, period_count
        ).otherwise(0),
        "gap_days": F.greatest(start - prev_max_end - 1, F.lit(0)),
    }
    sum_cols = ["periods", "unusable", "wrong_flags", "open_periods", *metrics]
    return (
        start_stats.withColumns(metrics)
        .groupBy(key)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )


def compute_coverage(periods: DataFrame, key: str) -> DataFrame:
    """Return the date ranges covered by valid periods, with the number of covering periods in `match_count`."""
    start_event = F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("step"))
    end_event = F.struct(
        F.date_add("valid_to", 1).alias("day"), F.lit(-1).alias("step")
    )
    events = (
        periods.filter(is_valid_period(key))
        .select(key, F.inline(F.array(start_event, end_event)))
        .dropna()
    )
    window = Window.partitionBy(key).orderBy("day")
    coverage = (
        events.groupBy(key, "day")
        .agg(F.sum("step").alias("step"))
        .select(
            key,
            F.col("day").alias("valid_from"),
            F.date_sub(F.lead("day").over(window), 1).alias("valid_to"),
            F.sum("step").over(running_window(window)).alias("match_count"),
        )
    )
    return coverage.filter(F.col("match_count") > 0)


def resolve_overlaps(periods: DataFrame, key: str, tiebreaker: str) -> DataFrame:
    """Split valid periods into non-overlapping segments, keeping the highest-priority period for each.

    On each day, the covering period with the latest start takes priority, then the one with the greatest
    `tiebreaker`. An older, longer period therefore applies again after a newer one ends.

    Each key's timeline is split at every period boundary, each period is exploded into the segments it covers, and
    the segments are deduplicated by priority. Periods of a hot key are distributed across tasks by start date, and
    a key has at most one boundary per calendar day.
    """
    attrs = get_attribute_columns(periods, [key])
    deduped = last_per_key(
        periods.filter(is_valid_period(key)), [key, *VALIDITY_COLUMNS], [tiebreaker]
    )
    priority_window = Window.partitionBy(key, "valid_from").orderBy(
        F.desc(tiebreaker), _last_day().desc()
    )
    superseded_until = F.max(_last_day()).over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = deduped.withColumn(
        "_can_win", F.coalesce(_last_day() > superseded_until, F.lit(True))
    )
    candidates = materialize(flagged.filter("_can_win").drop("_can_win"))

    events = candidates.select(
        key, F.explode(F.array("valid_from", F.date_add("valid_to", 1))).alias("day")
    )
    boundaries = events.groupBy(key).agg(
        F.sort_array(F.collect_set("day")).alias("_cuts"), F.count("*").alias("_edges")
    )
    with_boundaries = LookupTable(boundaries, [key], row_count="_edges").add_to(
        candidates, spread_by="valid_from"
    )

    def to_segment(boundary: Column, index: Column) -> Column:
        validity = boundary.alias("valid_from"), F.date_sub(
            F.get("_cuts", index + 1), 1
        ).alias("valid_to")
        return F.when(
            boundary.between(F.col("valid_from"), F.coalesce("valid_to", boundary)),
            F.struct(*validity),
        )

    covered_ranges = F.inline(F.array_compact(F.transform("_cuts", to_segment)))
    segments = with_boundaries.select(
        key, *attrs, F.col("valid_from").alias("_started"), covered_ranges
    )
    return last_per_key(
        segments, [key, *VALIDITY_COLUMNS], ["_started", tiebreaker]
    ).select(key, *attrs, *VALIDITY_COLUMNS)


def merge_adjacent_periods(
    periods: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Merge adjacent periods with equal tracked values into numbered versions. Input periods must not overlap."""
    window = Window.partitionBy(key).orderBy("valid_from")
    is_adjacent = F.date_add(F.lag("valid_to").over(window), 1).eqNullSafe(
        F.col("valid_from")
    )
    is_same_version = reduce(
        and_,
        [F.lag(name).over(window).eqNullSafe(F.col(name)) for name in tracked],
        is_adjacent,
    )
    numbered = periods.withColumn("starts", ~is_same_version).withColumn(
        "version_no", F.count_if("starts").over(running_window(window)).cast("int")
    )
    versions = numbered.groupBy(key, "version_no", *tracked).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
    )
    return versions.withColumn("is_current", is_current_flag())
