"""Wu-Manber (1994) multi-pattern search for equal-length phrases, operating on words instead of characters."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow.compute as pc

from tillstar.llm.words import Words, followed_by, concat_ranges

# Block size, in words, for shift table lookups. Bigrams such as "of the" are too common to be selective.
BLOCK_WORDS = 3

# The search uses one cursor per segment of this many words, and advances all cursors in one vectorized step.
_SEGMENT_LENGTH = 64


def _hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the n-gram of `length` words at each start index."""
    return reduce(
        followed_by,
        (word_hashes[starts + i] for i in range(length)),
        np.zeros(len(starts), np.uint64),
    )


def _compute_bucket_keys(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, block_size: int
) -> np.ndarray:
    """Compute sort keys that bucket phrases by the hash of their last block, then order them by prefix hash."""
    suffix_hashes = _hash_ngrams(word_hashes, starts + length - block_size, block_size)
    return (
        suffix_hashes >> 32 << 32
        | _hash_ngrams(word_hashes, starts, length - block_size) >> 32
    )


@dataclass(frozen=True)
class WuManber:
    """Search index in which phrase p is the `length` words of `source` starting at `starts[p]`.

    `shifts` maps a block hash to how far a window ending in that block can advance without missing a match.
    `keys` holds the sorted bucket keys, and `phrases` the corresponding phrase indices.
    """

    source: Words
    starts: np.ndarray
    length: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    phrases: np.ndarray

    @classmethod
    def build(
        cls, source: Words, word_hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> "WuManber":
        """Build the shift table and bucket keys for the phrases of `length` words at `starts`."""
        block_size = min(BLOCK_WORDS, length)
        shifts = np.full(
            max(2**16, 16 * len(starts)),
            length - block_size + 1,
            np.min_scalar_type(length),
        )
        for offset in range(length - block_size + 1):
            shifts[
                _hash_ngrams(word_hashes, starts + offset, block_size) % len(shifts)
            ] = (length - block_size - offset)
        keys = _compute_bucket_keys(word_hashes, starts, length, block_size)
        phrase_ids = np.argsort(keys)
        return cls(
            source, starts, length, block_size, shifts, keys[phrase_ids], phrase_ids
        )

    def search(
        self, words: Words, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and phrase index of every match within a single text, including overlaps."""
        candidates = self.stops(word_hashes)
        candidates = candidates[
            words.text_of(candidates) == words.text_of(candidates + self.length - 1)
        ]
        keys = _compute_bucket_keys(word_hashes, candidates, self.length, self.block)
        left = np.searchsorted(self.keys, keys)
        right = np.searchsorted(self.keys, keys, "right")
        starts = np.repeat(candidates, right - left)
        phrase_ids = self.phrases[concat_ranges(left, right - left)]
        for offset in range(self.length):
            is_equal = pc.equal(
                words.spelled(starts + offset),
                self.source.spelled(self.starts[phrase_ids] + offset),
            )
            match_mask = is_equal.to_numpy(zero_copy_only=False)
            starts = starts[match_mask]
            phrase_ids = phrase_ids[match_mask]
        return starts, phrase_ids

    def stops(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the start indices of candidate windows, whose last block has a zero shift and so may end a phrase."""
        num_windows = len(word_hashes) - self.length + 1
        cursors = np.arange(0, num_windows, _SEGMENT_LENGTH)
        segment_ends = np.minimum(cursors + _SEGMENT_LENGTH, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            block_hashes = _hash_ngrams(
                word_hashes, cursors + self.length - self.block, self.block
            )
            shifts = self.shifts[block_hashes % len(self.shifts)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        return np.concatenate(candidates)
