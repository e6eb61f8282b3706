"""Test benchmark decontamination against brute-force n-gram matching."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    lower_ascii,
    create_numbered_docs,
    with_clashing_columns,
)
from tests.support import assert_same_rows, table
from tillstar.llm.decontamination import BenchmarkIndex, Decontaminator
from tillstar.llm.words import LETTERS_AND_DIGITS, Words
from tillstar.llm.wu_manber import WuManber

BENCHMARK_SCHEMA = "item_id bigint, text string"
TEXT_STRATEGY = st.lists(st.sampled_from(["a ", "B,", "É ", "a"]), max_size=90).map(
    "".join
)
TEXT_LIST_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, max_size=5)


def brute_force_overlap(
    text: str | None, items: list[tuple[str, str | None]], window: int
) -> tuple:
    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(window, len(item))
        ngrams = [
            item[start : start + width]
            for start in range(len(item) - width + 1)
            if width
        ]
        for start in range(len(words) - width + 1):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXT_LIST_STRATEGY, TEXT_LIST_STRATEGY, st.integers(1, 10))
def test_index_matches_brute_force(texts, item_texts, window):
    items = [(str(i), text) for i, text in enumerate(item_texts)]
    ids = pa.array([item_id for item_id, _ in items], pa.string())
    index = BenchmarkIndex.build(ids, pa.array(item_texts, pa.string()), window)
    matches = index.occurrences(pa.array(texts, pa.string()))
    assert [tuple(row.values()) for row in matches.to_pylist()] == [
        brute_force_overlap(text, items, window) for text in texts
    ]


def test_wu_manber_skips_unrelated_text_and_rejects_hash_collisions():
    rng = random.Random(1)
    item, text = (
        Words.of(pa.array([" ".join(generate_words(rng, n))]), LETTERS_AND_DIGITS)
        for n in (10, 5_000)
    )
    matcher = WuManber.build(item, item.hashes(), np.array([0]), 10)
    assert len(matcher.stops(text.hashes())) <= 2
    colliding_hashes = np.resize(item.hashes(), 5_000)
    assert len(matcher.stops(colliding_hashes)) == 500
    assert len(matcher.search(text, colliding_hashes)[0]) == 0


@pytest.mark.parametrize("shard_bytes", [2**20, 300])
def test_finds_passages_regardless_of_position_and_shard_count(spark, shard_bytes):
    rng = random.Random(2)
    items = [
        (item_id, " ".join(generate_words(rng, length)))
        for item_id, length in [(2, 30), (10, 12), (None, 3)]
    ]
    items += [(11, items[0][1]), items[1], (12, None), (13, "?!")]
    passages = [
        items[0][1].split()[5:15],
        items[0][1].split()[5:14],
        items[1][1].upper().split(),
        items[2][1].split(),
    ]
    texts = [", ".join(generate_words(rng, 20) + passage) for passage in passages]
    texts += [*EDGE_CASE_TEXTS, " ".join(texts), "qq " * 200_000 + items[1][1]]
    rows = [(None if i == 2 else i, text) for i, text in enumerate(texts)] + [
        (0, texts[0])
    ]
    docs, benchmark = map(
        with_clashing_columns,
        (documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)),
    )
    normalized_items = [
        ("" if item_id is None else str(item_id), text) for item_id, text in items
    ]
    expected = [
        (id_, *brute_force_overlap(text, normalized_items, 10)) for id_, text in rows
    ]

    decontaminator = Decontaminator(shard_bytes=shard_bytes)
    actual = (
        decontaminator.find(docs, benchmark)
        .select("doc_id", "n_words", "hit_words", "item_ids")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    clean_df = decontaminator.keep_clean(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id"),
        [(id_,) for id_, _, hit_positions, _ in expected if not hit_positions],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    matches_df = Decontaminator().find(
        create_numbered_docs(spark, ["two words"]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert matches_df.select("n_words", "hit_words", "item_ids").collect() == [
        (2, [], [])
    ]
    assert (
        Decontaminator()
        .find(
            create_numbered_docs(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        )
        .collect()
        == []
    )
