"""Type 2 slowly changing dimensions (SCD2), built from one observation per key and day.

A history has one row per version, valid from `valid_from` through `valid_to`. Both bounds are inclusive, and a null
`valid_to` is open-ended. Callers first aggregate to one row per key and day, so each window partition holds at most
one row per calendar day, regardless of how many source rows a key has. All windows share a single shuffle by key.
"""

from collections.abc import Sequence
from enum import StrEnum
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

VALIDITY_COLUMNS = ("valid_from", "valid_to")


class NullRule(StrEnum):
    """How change detection handles a day with a null tracked value."""

    RESTART = "restart"
    """Keep the day in the current version, and start a new version on the next observed day even without a change."""

    VERSION = "version"
    """Treat null as a regular value that gets its own version."""

    SKIP = "skip"
    """Ignore the null and forward-fill the last known value."""


def running_window(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame from the first row of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def flag_version_starts(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tracked: Sequence[str],
    nulls: NullRule = NullRule.VERSION,
) -> DataFrame:
    """Add a `starts_version` flag to each daily row and set the tracked columns to the values of its version.

    A null date is treated as a single day that sorts before all others.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    if nulls == NullRule.SKIP:
        non_null_values = F.when(
            reduce(and_, map(F.isnotnull, tracked)), F.struct(*tracked)
        )
        last_known = F.last(non_null_values, ignorenulls=True).over(
            running_window(window)
        )
        df = df.withColumns({name: last_known[name] for name in tracked})
    prev_values = {name: F.lag(name).over(window) for name in tracked}
    if nulls == NullRule.RESTART:
        is_start = reduce(
            or_,
            [
                prev.isNull() | (F.col(name) != prev)
                for name, prev in prev_values.items()
            ],
        )
        version_values = {
            name: F.when(is_start, F.col(name)).otherwise(prev)
            for name, prev in prev_values.items()
        }
        return df.withColumns(
            {"starts_version": is_start.eqNullSafe(True), **version_values}
        )
    change_conditions = [
        ~F.col(name).eqNullSafe(prev) for name, prev in prev_values.items()
    ]
    if nulls == NullRule.VERSION:
        change_conditions.append(F.row_number().over(window) == 1)
    return df.withColumn("starts_version", reduce(or_, change_conditions))


def assign_version_numbers(
    flagged_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Build a daily timeline by adding `version_no` and `valid_from` to each row from `flag_version_starts`."""
    cumulative_window = running_window(Window.partitionBy(*keys).orderBy(date_col))
    return flagged_df.withColumns(
        {
            "version_no": F.count_if("starts_version")
            .over(cumulative_window)
            .cast("int"),
            "valid_from": F.max(F.when(F.col("starts_version"), F.col(date_col))).over(
                cumulative_window
            ),
        }
    )


def build_validity_ranges(
    flagged_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Convert `flag_version_starts` output to versions numbered from 1, each ending the day before the next starts."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    starts = (
        flagged_df.filter("starts_version")
        .drop("starts_version")
        .withColumnRenamed(date_col, "valid_from")
    )
    versions = starts.withColumns(
        {
            "version_no": F.row_number().over(window),
            "valid_to": F.date_sub(F.lead("valid_from").over(window), 1),
        }
    )
    return versions.withColumn("is_current", is_current_flag())


def build_scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tracked: Sequence[str],
    nulls: NullRule = NullRule.VERSION,
) -> DataFrame:
    """Build one version per key and change in the tracked columns, with `version_no`, validity and `is_current`."""
    history = build_validity_ranges(
        flag_version_starts(df, keys, date_col, tracked, nulls), keys, date_col
    )
    return history.select(
        *keys, "version_no", *tracked, *VALIDITY_COLUMNS, "is_current"
    )


def is_current_flag() -> Column:
    """Return the `is_current` flag: 1 for an open-ended version, otherwise 0."""
    return F.col("valid_to").isNull().cast("int")


def surrogate_key(natural_key: Column, valid_from: Column) -> Column:
    """Return a surrogate key that is unique within a dimension and stable when other versions are added or removed.

    The key is the SHA-256 of '<natural_key>|<valid_from>', or null if either part is null.
    """
    return F.sha2(
        F.concat(natural_key.cast("string"), F.lit("|"), valid_from.cast("string")), 256
    )


def get_attribute_columns(history: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the column names of a history, excluding its key and validity columns."""
    return [name for name in history.columns if name not in (*keys, *VALIDITY_COLUMNS)]


def effective_version(version_col: str, date_col: str, window: WindowSpec) -> Column:
    """Forward-fill the version struct from its start row, returning null once the row's date is past `valid_to`."""
    latest = F.last(version_col, ignorenulls=True).over(running_window(window))
    return F.when(
        F.coalesce(latest["valid_to"] >= F.col(date_col), F.lit(True)), latest
    )


def overlay_histories(
    base: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split the versions of `base` wherever a version of `other` starts or ends.

    The resulting segments cover exactly the dates of `base` and have the attributes of both histories. Attributes of
    `other` are null on dates it does not cover. Versions need a `valid_from` and must not overlap within a history.
    """

    def to_boundary_events(history: DataFrame, side: str) -> DataFrame:
        boundaries = F.posexplode(
            F.array("valid_from", F.date_add("valid_to", 1))
        ).alias("edge", "day")
        version = F.struct("valid_to", *get_attribute_columns(history, keys)).alias(
            side
        )
        events = history.select(*keys, version, boundaries).filter(
            F.col("day").isNotNull()
        )
        return events.select(
            *keys, "day", F.when(F.col("edge") == 0, F.col(side)).alias(side)
        )

    window = Window.partitionBy(*keys).orderBy("day")
    events = to_boundary_events(base, "base").unionByName(
        to_boundary_events(other, "other"), allowMissingColumns=True
    )
    states = events.select(
        *keys,
        "day",
        F.lead("day").over(window).alias("next_day"),
        effective_version("base", "day", window).alias("base"),
        effective_version("other", "day", window).alias("other"),
    )
    is_last_event_of_day = ~F.col("next_day").eqNullSafe(F.col("day"))
    return states.filter(is_last_event_of_day & F.col("base").isNotNull()).select(
        *keys,
        F.col("day").alias("valid_from"),
        F.date_sub("next_day", 1).alias("valid_to"),
        *[f"base.{name}" for name in get_attribute_columns(base, keys)],
        *[f"other.{name}" for name in get_attribute_columns(other, keys)],
    )


def diff_histories(
    before: DataFrame, after: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and `valid_from` in either history, with its `change`: insert, delete, update or keep.

    Values come from `after`, or from `before` for deleted versions. Comparisons are null-safe.
    """

    def to_structs(history: DataFrame, side: str) -> DataFrame:
        return history.select(
            F.struct(*keys, "valid_from").alias("version"),
            F.struct(*value_cols).alias(side),
        )

    old, new = F.col("before"), F.col("after")
    change = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old == new, "keep")
        .otherwise("update")
    )
    joined = to_structs(before, "before").join(
        to_structs(after, "after"), "version", "full"
    )
    return joined.select(
        "version.*",
        change.alias("change"),
        *[F.coalesce(new, old)[c].alias(c) for c in value_cols],
    )
