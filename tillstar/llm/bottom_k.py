"""Bottom-k sketches of word shingles (Broder 1997), and pairwise comparison of a bounded block of texts in one task."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from hashlib import blake2b
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tillstar.llm.batches import list_array, struct_array
from tillstar.llm.words import (
    ALL_BUT_WHITESPACE,
    Words,
    followed_by,
    concat_ranges,
    sorted_set,
)

SKETCH_SCHEMA = "n_shingles bigint, digest binary, sketch array<bigint>, needed int"

# Set-by-value and pair-by-value matrices are built in chunks of about this many cells.
_MAX_CHUNK_CELLS = 2**21


@dataclass(frozen=True)
class BottomKSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `shingle_words` consecutive words. Words are split on ASCII whitespace, with A-Z lower-cased. A shorter
    text is a single shingle, and a text without words has an empty set. Each shingle is represented by a 64-bit hash,
    and a sketch keeps the `k` smallest hashes of a set.

    Matches are verified on the full sets, so there are no false positives. The sketch prefilter misses a pair exactly
    at the threshold with probability at most `miss`, and a more similar pair with far lower probability.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    k: int = 96
    miss: float = 1e-7

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0 < self.threshold <= 1
            and self.least_agreement >= 1
        ):
            raise ValueError(
                "shingles need a word, the threshold must be in (0, 1], and k large enough to tell it"
            )

    @cached_property
    def least_agreement(self) -> int:
        """Lower bound on how many of their union's `k` smallest hashes two matching sets share.

        The bound fails with probability at most `miss`.
        """
        k, p = self.k, self.threshold
        binomial_pmf = (
            math.comb(k, overlap) * p**overlap * (1 - p) ** (k - overlap)
            for overlap in range(k)
        )
        return sum(cdf <= self.miss for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of(texts, ALL_BUT_WHITESPACE)
        word_hashes = words.hashes()
        ngram_hashes = [word_hashes[:0], word_hashes]
        for length in range(1, self.shingle_words):
            ngram_hashes.append(
                followed_by(ngram_hashes[-1][:-1], word_hashes[length:])
            )
        lengths = np.minimum(words.counts(), self.shingle_words).tolist()
        spans = pairwise(words.bounds.tolist())
        return [
            sorted_set(ngram_hashes[length][start : end - length + 1])
            for (start, end), length in zip(spans, lengths)
        ]

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's `n_shingles`, shingle set `digest`, `sketch`, and the sketch overlap `needed` to match."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(values) for values in sets], np.int64)
        row_indices, sketch_values = _flatten_sets(
            [values[: self.k] for values in sets]
        )
        return struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [blake2b(values, digest_size=16).digest() for values in sets],
                pa.binary(),
            ),
            sketch=list_array(row_indices, sketch_values.view(np.int64), len(sets)),
            needed=self._needed(sizes).astype(np.int32),
        )

    def links(self, block: pa.Table) -> pa.Table:
        """Find the connected components of matching texts in a block of `node` and `text` rows.

        Return one edge (`a`, `b`) from the smallest node of each component to each of its other nodes.
        """
        block = block.sort_by("node")
        nodes = block["node"].to_numpy()
        sets = self.shingle_sets(block["text"].combine_chunks())
        sizes = np.array([len(values) for values in sets])
        sketches = [values[: self.k] for values in sets]
        min_overlap = self._needed(np.maximum.outer(sizes, sizes))

        left, right = np.nonzero(
            np.triu(compute_intersection_sizes(sketches) >= min_overlap, 1)
        )
        is_candidate = (
            count_sketch_matches(sketches, left, right, self.k)
            >= min_overlap[left, right]
        )
        left = left[is_candidate]
        right = right[is_candidate]

        candidate_rows, inverse = np.unique([left, right], return_inverse=True)
        overlap = compute_intersection_sizes([sets[row] for row in candidate_rows])[
            tuple(inverse.reshape(2, -1))
        ]
        is_match = overlap >= self._share_of(sizes[left] + sizes[right] - overlap)
        roots = _label_connected_components(len(nodes), left[is_match], right[is_match])
        is_non_root = roots != np.arange(len(nodes))
        return pa.table({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})

    def _needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum sketch overlap for sets of these sizes to match. A small set fits whole in its sketch."""
        return np.minimum(self._share_of(sizes), self.least_agreement)

    def _share_of(self, sizes: np.ndarray) -> np.ndarray:
        """Return ceil(threshold * sizes), using integer arithmetic so rounding never drops a pair at the threshold."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return -(-sizes * ratio.numerator // ratio.denominator)


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes.

    Only posting lists with more than one member are counted, so the diagonal does not hold the set sizes.
    """
    set_indices, values = _flatten_sets(sets)
    sort_order = np.argsort(values)
    set_indices = set_indices[sort_order]
    values = values[sort_order]
    equals_previous = np.append(False, values[1:] == values[:-1])[: len(values)]
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_indices = set_indices[is_shared]
    list_ids = np.cumsum(~equals_previous[is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    list_count = list_ids.max(initial=-1) + 1
    chunk_size = _MAX_CHUNK_CELLS // max(len(sets), 1)
    for start in range(0, list_count, chunk_size):
        chunk = slice(*np.searchsorted(list_ids, [start, start + chunk_size]))
        membership = np.zeros(
            (len(sets), min(chunk_size, list_count - start)), np.float32
        )
        membership[set_indices[chunk], list_ids[chunk] - start] = 1
        counts += (membership @ membership.T).astype(np.int64)
    return counts


def count_sketch_matches(
    sketches: list[np.ndarray], left: np.ndarray, right: np.ndarray, k: int
) -> np.ndarray:
    """For each pair, count how many of the union's `k` smallest values are in both sketches.

    The count is `k` times the estimated Jaccard similarity.
    """
    sketch_indices, values = _flatten_sets(sketches)
    ranks = np.full((len(sketches), k), len(values), np.int32)
    ranks[sketch_indices, concat_ranges(0, np.bincount(sketch_indices))] = (
        np.searchsorted(np.sort(values), values)
    )
    match_counts = np.empty(len(left), np.int64)
    for start in range(0, len(left), _MAX_CHUNK_CELLS // k):
        chunk = slice(start, start + _MAX_CHUNK_CELLS // k)
        merged = np.sort(np.hstack([ranks[left[chunk]], ranks[right[chunk]]]))
        in_both = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] < len(values))
        match_counts[chunk] = (
            in_both & (np.cumsum(~in_both, axis=1, dtype=np.int32) < k)
        ).sum(axis=1)
    return match_counts


def _flatten_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the sets into two parallel arrays: the index of each value's set, and the values."""
    set_indices = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    return set_indices, np.concatenate([np.empty(0, np.uint64), *sets])


def _label_connected_components(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    labels = np.arange(node_count)
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
