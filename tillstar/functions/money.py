"""Monetary sums that are independent of row order and rounded only once.

Summing doubles can give 99.99999999999999 on one run and 100.0 on the next, which moves a customer across a tier
threshold. Amounts are therefore summed as decimals, which is exact for any total. Amounts of a trillion or more are
summed separately as doubles, so that an outlier price neither fails the job with a decimal overflow nor gets dropped.
An "exact amount" is a struct of these two parts, `regular` and `outsized`.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

AMOUNT_PARTS = ("regular", "outsized")

# A double is only accurate to 15 significant digits, so larger amounts are converted at a smaller scale.
_SIGNIFICANT_DIGITS = 15
_DECIMALS = (12, 9, 6, 3)


def to_exact_amount(amount: Column) -> Column:
    """Convert a double to an exact amount struct. Both parts are null for null input."""

    def to_decimal(scale: int) -> Column:
        unscaled = F.rint(amount * 10.0**scale).cast("bigint").cast("decimal(16,0)")
        return F.when(
            F.abs(amount) < 10.0 ** (_SIGNIFICANT_DIGITS - scale),
            unscaled * Decimal(1).scaleb(-scale),
        )

    outsized = F.when(
        F.abs(amount) >= 10.0 ** (_SIGNIFICANT_DIGITS - _DECIMALS[-1]), amount
    )
    return _build_amount_struct(F.coalesce(*map(to_decimal, _DECIMALS)), outsized)


def sum_exact_amounts(
    amounts: Column | str, window: WindowSpec | None = None
) -> Column:
    """Sum exact amounts as an aggregate, or as a window function if `window` is given.

    Assign a windowed sum to its own column before rounding it, because Spark recomputes it for every reference.
    """
    sums = [
        F.sum((F.col(amounts) if isinstance(amounts, str) else amounts)[part])
        for part in AMOUNT_PARTS
    ]
    return _build_amount_struct(
        *(total.over(window) if window else total for total in sums)
    )


def exact_sum(col_name: str) -> Column:
    """Aggregate a column of doubles into an exact sum."""
    return sum_exact_amounts(to_exact_amount(F.col(col_name)))


def subtract_exact_amounts(amount: Column, other: Column) -> Column:
    """Subtract one exact amount from another, treating null as 0."""
    return _build_amount_struct(
        *(
            F.zeroifnull(amount[part]) - F.zeroifnull(other[part])
            for part in AMOUNT_PARTS
        )
    )


def to_money(amount: Column) -> Column:
    """Convert an exact amount to a double rounded to cents (half away from zero). Null if both parts are null."""
    regular = F.round(amount["regular"], 2).cast("double")
    outsized = amount["outsized"]
    return F.when(outsized.isNull(), regular).otherwise(
        outsized + F.zeroifnull(regular)
    )


def to_money_or_zero(amount: Column) -> Column:
    """Like `to_money`, but return 0 instead of null."""
    return F.coalesce(to_money(amount), F.lit(0.0))


def _build_amount_struct(*parts: Column) -> Column:
    return F.struct(
        *(part.alias(name) for name, part in zip(AMOUNT_PARTS, parts, strict=True))
    )
