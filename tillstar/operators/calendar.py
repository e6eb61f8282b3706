"""Calendar generation and date gap filling."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import calendar_attributes
from tillstar.sources.scratch import materialize_with_metrics


def build_calendar_days(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per `date` from the minimum to the maximum of `date_col`, or no rows if it has no dates."""
    bounds_df = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds_df.select(
        F.explode(date_sequence(F.col("first"), F.col("last"))).alias("date")
    )


def build_calendar_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """Extend `build_calendar_days` with year, month, day, quarter, weekday name and weekend flag."""
    return build_calendar_days(df, date_col).withColumns(
        calendar_attributes(F.col("date"))
    )


def date_sequence(start: Column, end: Column, step: int = 1) -> Column:
    """Return an array of dates from `start` to `end`, inclusive. `end` must not precede `start`."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end), F.lit(step))
    return F.transform(epoch_days, F.date_from_unix_date)


class DateRange(NamedTuple):
    """Minimum and maximum dates as literal columns. Both are null if there are no dates."""

    first: Column
    last: Column


def compute_date_range(df: DataFrame, date_col: str) -> DateRange:
    """Eagerly compute the range of a date column."""
    return _to_date_range(df.agg(*_min_max_epoch_days(date_col)).first())


def materialize_with_date_ranges(
    df: DataFrame, *date_cols: str
) -> tuple[DataFrame, *tuple[DateRange, ...]]:
    """Return `df` as a scratch table, followed by the range of each date column, evaluating `df` only once."""
    table, bounds = materialize_with_metrics(
        df, *[bound for col in date_cols for bound in _min_max_epoch_days(col)]
    )
    return table, *map(_to_date_range, zip(bounds[::2], bounds[1::2]))


def _min_max_epoch_days(date_col: str) -> list[Column]:
    return [F.unix_date(F.min(date_col)), F.unix_date(F.max(date_col))]


def _to_date_range(epoch_days: Sequence[int | None]) -> DateRange:
    return DateRange(
        *(F.date_from_unix_date(F.lit(epoch_day)) for epoch_day in epoch_days)
    )


def fill_missing_days(
    totals_df: DataFrame,
    keys_df: DataFrame,
    date_col: str,
    dates: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per key and date in the `dates` array, filling measures missing from `totals_df` with 0.

    `keys_df` must contain distinct keys, and `totals_df` at most one row per key and date.
    """
    grid_df = keys_df.select("*", F.explode(dates).alias(date_col))
    return grid_df.join(
        totals_df.select(*grid_df.columns, *measures), grid_df.columns, "left"
    ).fillna(0, list(measures))
