"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken 2003), using built-in per-row expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import indices, let, scan

# Tokenization patterns. Character tokens suit scripts written without spaces, at several times the cost.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
CHARACTER_PATTERN = r"[\p{L}\p{M}\p{N}]"

# A fold copies its accumulated hashes at every step, so the rolling hash restarts after this many to bound the cost.
_SEGMENT_LENGTH = 16


@dataclass(frozen=True)
class Winnowing:
    """Hash every k-gram and keep the minimum of each `window` consecutive hashes, taking the rightmost on ties.

    Texts that share a passage of `k + window - 1` tokens share a selected hash within it; matches shorter than `k`
    tokens are ignored, as are case, spacing and punctuation. About 2 in `window + 1` hashes are kept.
    """

    k: int = 5
    window: int = 4
    unit: str = WORD_PATTERN

    def __post_init__(self):
        if not (1 <= self.k < 64 and self.window >= 1):
            raise ValueError("k must be from 1 to 63, and the window at least 1")

    def add_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add a `fingerprint` column computed from the full text. Duplicate rows are preserved."""
        return docs.withColumn("fingerprint", self.fingerprint(F.col("text")))

    def fingerprint(self, text: Column) -> Column:
        """Return the selected k-grams in order, as structs of `hash` and the 0-based `position` of the first token.

        Fewer than `k` tokens form one k-gram, and fewer than `window` k-grams form one window, so any text with a
        token has a non-empty fingerprint. Null text and text without tokens have an empty fingerprint.
        """
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(self.unit), 0
        )
        return let(
            let(
                F.transform(tokens, lambda token: F.xxhash64(token)),
                self.rolling_hashes,
            ),
            self.select,
        )

    def rolling_hashes(self, token_hashes: Column) -> Column:
        """Compute the cyclic polynomial hash of each k-gram incrementally, adding one token and removing another."""

        def roll_hash(acc: Column, delta: Column) -> Column:
            return _rotate_left(acc, 1).bitwiseXOR(delta)

        def compute_delta(outgoing: Column, incoming: Column) -> Column:
            return _rotate_left(outgoing, self.k).bitwiseXOR(incoming)

        def hash_segment(offset: Column) -> Column:
            initial = F.aggregate(
                F.slice(token_hashes, offset + 1, self.k),
                F.lit(0).cast("bigint"),
                roll_hash,
            )
            incoming = F.slice(token_hashes, offset + self.k + 1, _SEGMENT_LENGTH - 1)
            return scan(
                F.zip_with(
                    F.slice(token_hashes, offset + 1, F.size(incoming)),
                    incoming,
                    compute_delta,
                ),
                initial,
                roll_hash,
            )

        return F.flatten(
            F.transform(
                indices(_count_ngrams(token_hashes, self.k), _SEGMENT_LENGTH),
                hash_segment,
            )
        )

    def select(self, hashes: Column) -> Column:
        """Select the minimum hash and its position from each sliding window of k-gram hashes.

        A window's minimum is the smaller of the minima of two narrower windows, so the width doubles with each pass.
        """

        def argmin(left: Column, right: Column) -> Column:
            return F.when(hashes[right] <= hashes[left], right).otherwise(left)

        def widen_windows(min_indices: Column, offset: int) -> Column:
            return let(
                min_indices,
                lambda arr: F.zip_with(
                    arr, F.slice(arr, offset + 1, F.size(arr)), argmin
                ),
            )

        min_indices, width = indices(F.size(hashes)), 1
        while width < self.window:
            step = min(width, self.window - width)
            min_indices, width = widen_windows(min_indices, step), width + step
        positions = F.array_distinct(
            F.slice(min_indices, 1, _count_ngrams(hashes, self.window))
        )
        return F.transform(
            positions,
            lambda pos: F.struct(hashes[pos].alias("hash"), pos.alias("position")),
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size, union_size = (
        F.size(op(left["hash"], right["hash"]))
        for op in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def _count_ngrams(values: Column, length: int) -> Column:
    """Count the n-grams of `length` in an array. A shorter array counts as one n-gram unless it is empty."""
    return F.greatest(F.size(values) - length + 1, F.least(F.size(values), F.lit(1)))


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
