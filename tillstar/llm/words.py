"""Vectorized tokenization and 64-bit word hashing for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa

SPACE_BYTE = ord(" ")

# PREFIX_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood 2014).
GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_EIGHT_SPACES = np.frombuffer(b" " * 8, np.uint64)[0]


def _build_translation_table(allowed_chars: str) -> bytes:
    """Build a byte table that lowercases A-Z and maps disallowed ASCII to spaces. Non-ASCII bytes are unchanged."""
    return bytes(
        code if code > 127 or chr(code) in allowed_chars else SPACE_BYTE
        for code in range(256)
    ).lower()


LETTERS = _build_translation_table(ascii_letters)
LETTERS_AND_DIGITS = _build_translation_table(ascii_letters + digits)
ALL_BUT_WHITESPACE = _build_translation_table(
    "".join(chr(code) for code in range(128) if chr(code) not in whitespace)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def followed_by(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine prefix hashes (`first`) with last-word hashes (`second`) into order-sensitive sequence hashes."""
    return mix64(first * GOLDEN + second)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sorted_set(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes this is several times faster than `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def find_member_indices(sorted_members: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_members`, skipping values that are not found."""
    if not len(sorted_members):
        return np.empty(0, np.int64)
    indices = np.minimum(
        np.searchsorted(sorted_members, values), len(sorted_members) - 1
    )
    return indices[sorted_members[indices] == values]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def concat_texts(texts: pa.Array, alphabet: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes of all texts, each padded with a space on both sides, and the padded texts' offsets."""
    parts = encode_utf8(texts)
    joined = b"".join([b" ", b"  ".join(parts), b" " * 9]).translate(alphabet)
    return np.frombuffer(joined, np.uint8), np.cumsum(
        [0, *(len(part) + 2 for part in parts)]
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is bytes i through i + 7 read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word i is `data[edges[2 * i] : edges[2 * i + 1]]`, and text t contains the words `bounds[t] : bounds[t + 1]`.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes) -> "Words":
        """Tokenize texts into maximal runs of the alphabet's characters."""
        data, offsets = concat_texts(texts, alphabet)
        in_word = data != SPACE_BYTE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        return cls(data, edges, np.searchsorted(edges, offsets, "right") // 2)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the given words."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), max(len(self.edges) - 1, 0), buffers
        )
        return words_and_gaps.take(2 * word_indices)

    def hashes(self) -> np.ndarray:
        """Hash each word in full, in 8-byte chunks."""
        starts = self.edges[0::2]
        lengths = self.edges[1::2] - self.edges[0::2]
        hashes = self._hash_eight(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_chunk_counts)
        offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_hashes = self._hash_eight(
            starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(
            hashes, word_indices, followed_by(offsets.astype(np.uint64), tail_hashes)
        )
        return hashes

    def stems(self, length: int) -> np.ndarray:
        """Hash the first `length` bytes (at most 8) of each word. A word within that length is its own stem."""
        starts, ends = self.edges[0::2], self.edges[1::2]
        return self._hash_eight(starts, np.minimum(ends - starts, length))

    def _hash_eight(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        # XOR with spaces leaves no zero bytes inside a word, so the masked-out zeros unambiguously mark its end.
        return mix64(
            (sliding_uint64_view(self.data)[starts] ^ _EIGHT_SPACES)
            & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
