"""Integer bitsets stored as 64-bit words, which `bit_or` can combine in a plain hash aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def word_index(number: Column) -> Column:
    """Return the index of the word that holds the bit for `number`. Negative numbers have negative indexes."""
    return F.shiftright(number, WORD_BITS.bit_length() - 1)


def bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with only the bit for `number` set."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        number.bitwiseAND(WORD_BITS - 1).cast("int"),
    )
