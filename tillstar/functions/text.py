"""Parsers for the string columns of raw orders.

Invalid input yields null and never raises, with ANSI mode on or off. Spark's casts accept more than the feeds allow
(a leading tab, 'NaN', '1d', '2024-1-5'), so each parser also validates the format with a regex. The regex costs
several times as much as the cast, so a fast path skips it for common values where a successful cast proves validity.
"""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_missing(text: Column) -> Column:
    """Return whether a string is null or empty. A string of spaces does not count as missing."""
    return text.isNull() | (text == "")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def trimmed(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_as_null(F.trim(text))


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer: '007' and ' 7' are 7, while '7.0' is null."""
    return F.when(
        _starts_and_ends_with_digit(text) | _matches_pattern(text, INTEGER_PATTERN),
        text.try_cast("int"),
    )


def parse_plain_int(text: Column) -> Column:
    """Parse an integer in canonical form only: '7' is 7, while '007', '+7' and ' 7' are null."""
    number = text.try_cast("int")
    return F.when(number.cast("string") == text, number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent as a double."""
    number = F.when(
        _starts_and_ends_with_digit(text) | _matches_pattern(text, DECIMAL_PATTERN),
        text.try_cast("double"),
    )
    return F.when(F.abs(number) < float("inf"), number)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    has_iso_layout = (
        (F.octet_length(text) == 10)
        & (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
    )
    return F.when(
        (has_iso_layout & _starts_and_ends_with_digit(text))
        | _matches_pattern(text, ISO_DATE_PATTERN),
        text.try_cast("date"),
    )


def _starts_and_ends_with_digit(text: Column) -> Column:
    """Return whether a string starts with 1-9 (':' sorts right after '9') and ends with a digit."""
    return text.between("1", ":") & F.lit(digits).contains(text.substr(-1, 1))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")
