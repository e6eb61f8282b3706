"""Test winnowing against a brute-force reference that rehashes every k-gram and scans every window."""

import random
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_words,
    create_numbered_docs,
    with_clashing_columns,
)
from tests.support import table
from tillstar.llm.winnowing import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    Winnowing,
    jaccard_similarity,
)


def brute_force_fingerprint(
    token_hashes: list[int], k: int, window: int
) -> list[tuple[int, int]]:
    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (64 - bits)) % 2**64

    def hash_kgram(kgram: list[int]) -> int:
        unsigned = reduce(
            xor,
            (
                rotate_left(token_hash % 2**64, bits)
                for bits, token_hash in enumerate(reversed(kgram))
            ),
        )
        return unsigned - 2**64 * (unsigned >= 2**63)

    if not token_hashes:
        return []
    hashes = [
        hash_kgram(token_hashes[start : start + k])
        for start in range(max(len(token_hashes) - k + 1, 1))
    ]
    windows = [
        range(start, min(start + window, len(hashes)))
        for start in range(max(len(hashes) - window + 1, 1))
    ]
    return [
        (hashes[pos], pos)
        for pos in sorted(
            {
                min(positions, key=lambda pos: (hashes[pos], -pos))
                for positions in windows
            }
        )
    ]


@pytest.mark.parametrize(
    ("k", "window", "unit"),
    [
        (5, 4, WORD_PATTERN),
        (1, 1, WORD_PATTERN),
        (2, 7, WORD_PATTERN),
        (20, 3, CHARACTER_PATTERN),
    ],
)
def test_fingerprints_match_brute_force_with_rightmost_tie_break(
    spark, k, window, unit
):
    rng = random.Random(1)
    samples = [rng.choices("abc", k=length) for length in [*range(45), 3_000]] + [
        ["a"] * 40,
        ["a", "b"] * 20,
    ]
    hashes = dict(
        table(spark, "abc", "unit string").select("unit", F.xxhash64("unit")).collect()
    )
    result_df = Winnowing(k, window, unit).add_fingerprints(
        create_numbered_docs(spark, map(" ".join, samples))
    )
    assert collect_column_by_id(result_df, "fingerprint") == [
        brute_force_fingerprint([hashes[token] for token in tokens], k, window)
        for tokens in samples
    ]


def test_shared_passage_of_guaranteed_length_matches_at_correct_offsets(spark):
    rng, texts = random.Random(2), []
    for _ in range(100):
        passage = generate_words(rng, 5 + 4 - 1)
        texts += [
            " ".join(generate_words(rng, offset) + passage + generate_words(rng, 9))
            for offset in (11, 30)
        ]
    fingerprints = collect_column_by_id(
        Winnowing(k=5, window=4).add_fingerprints(create_numbered_docs(spark, texts)),
        "fingerprint",
    )
    for first, second in zip(fingerprints[::2], fingerprints[1::2]):
        assert {(value, pos - 11) for value, pos in first} & {
            (value, pos - 30) for value, pos in second
        }


def test_similarity_ignores_case_whitespace_and_punctuation(spark):
    pairs = [
        ("One, two;  THREE", "one two\nthree!"),
        ("one two", "two one"),
        (None, "?"),
        ("", "one"),
    ]
    left, right = (Winnowing().fingerprint(F.col(name)) for name in "ab")
    rows = (
        table(spark, pairs, "a string, b string")
        .select(jaccard_similarity(left, right))
        .collect()
    )
    assert [row[0] for row in rows] == [1.0, 0.0, 1.0, 0.0]


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark):
    long_text = " ".join(generate_words(random.Random(3), 100_000))
    docs = with_clashing_columns(
        documents(spark, [(1, text) for text in [*EDGE_CASE_TEXTS, "a", long_text]])
    )
    fingerprints = [
        row.fingerprint
        for row in Winnowing().add_fingerprints(docs).select("fingerprint").collect()
    ]
    assert [len(fingerprint) for fingerprint in fingerprints[:-1]] == [
        0,
        0,
        0,
        0,
        1,
        0,
        1,
        1,
        1,
    ]
    assert fingerprints[-1][-1].position >= 100_000 - 8
    assert Winnowing().add_fingerprints(docs.limit(0)).collect() == []
