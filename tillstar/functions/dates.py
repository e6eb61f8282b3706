"""Date expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SATURDAY = 5


def format_month(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(date_col.cast("string"), 1, 7)


def week_start(date_col: Column) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def is_weekend(date_col: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= _SATURDAY


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the attribute columns of a date dimension, keyed by name."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "quarter": F.quarter(date_col),
        "day_of_week": F.dayname(date_col),
        "is_weekend": is_weekend(date_col).cast("int"),
    }
