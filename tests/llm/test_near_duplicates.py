"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity on full shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import LARGE_DATA_CONF
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    lower_ascii,
    create_numbered_docs,
    with_clashing_columns,
)
from tests.support import assert_same_rows
from tillstar.llm.bottom_k import (
    BottomKSimilarity,
    compute_intersection_sizes,
    count_sketch_matches,
)
from tillstar.llm.near_duplicates import NearDuplicateDetector


def brute_force_duplicate_groups(texts: list[str | None], width: int) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(r"[^ \t-\r]+", lower_ascii(text))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }

    shingle_sets, groups = [extract_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
            and groups[a] != groups[b]
        ):
            merged = {groups[a], groups[b]}
            groups = [min(merged) if group in merged else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def build_corpus() -> list[str | None]:
    """Build near-threshold clusters, a sliding-window chain, a shared passage, very short texts and edge cases."""
    rng, texts = random.Random(1), []
    for length, num_copies in [(12, 6), (60, 10), (400, 10), (150, 120)]:
        original = generate_words(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randint(0, 1 + length // 14))
            for _ in range(num_copies)
        ]
    chain_words = generate_words(rng, 500)
    shared_passage = generate_words(rng, 100)
    texts += [chain_words[start : start + 100] for start in range(0, 400, 10)]
    texts += [
        shared_passage + generate_words(rng, rng.randint(5, 60)) for _ in range(40)
    ]
    texts += [rng.choices(["of", "The", "and"], k=rng.randint(1, 9)) for _ in range(80)]
    rng.shuffle(texts)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("width", "block_documents", "settings"),
    [(2, 96, {}), (2, 6, LARGE_DATA_CONF), (5, 6, {})],
)
def test_clusters_match_brute_force_across_block_sizes_and_join_strategies(
    spark, configure, width, block_documents, settings
):
    configure(settings)
    components_df = NearDuplicateDetector(
        BottomKSimilarity(width), block_documents
    ).components(create_numbered_docs(spark, build_corpus()))
    assert_same_rows(components_df, brute_force_duplicate_groups(build_corpus(), width))


def test_threshold_is_exact_for_short_and_long_texts(spark):
    def build_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    texts = [
        build_text("a", 5),
        build_text("a", 4),
        build_text("b", 100_000),
        build_text("b", 80_000),
        build_text("c", 100_000),
        build_text("c", 79_999),
    ]
    components_df = NearDuplicateDetector().components(
        create_numbered_docs(spark, texts)
    )
    assert_same_rows(
        components_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 2, 4, 5])
    )


def test_comparison_cost_scales_linearly_with_cluster_size(spark, monkeypatch):
    rng = random.Random(2)
    original_compare = NearDuplicateDetector._compare
    assignment_counts = []

    def counting_compare(self, docs, block_assignments):
        assignment_counts.append(block_assignments.count())
        return original_compare(self, docs, block_assignments)

    monkeypatch.setattr(NearDuplicateDetector, "_compare", counting_compare)
    original = generate_words(rng, 200)
    docs = create_numbered_docs(
        spark, [" ".join(replace_random_words(rng, original, 1)) for _ in range(2_000)]
    )
    assert (
        NearDuplicateDetector(block_documents=16)
        .components(docs)
        .filter("kept")
        .count()
        == 1
    )
    assert sum(assignment_counts) < 4 * 2_000


def test_keeps_one_row_per_cluster_regardless_of_ids_and_extra_columns(spark):
    rows = [
        (None, "a b"),
        (5, "A  b"),
        (5, "A  b"),
        (7, "a b"),
        (7, "other"),
        (None, "alone"),
        (8, None),
        (9, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = NearDuplicateDetector().keep_one(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[4:]])
    components_df = (
        NearDuplicateDetector().components(docs).select("doc_id", "component_id")
    )
    assert_same_rows(
        components_df,
        [(None, 5), (5, 5), (5, 5), (7, 5), (7, 7), (None, None), (8, 8), (9, 9)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        NearDuplicateDetector().keep_one(create_numbered_docs(spark, [])).collect()
        == []
    )


def test_intersection_sizes_and_sketch_matches_agree_with_set_operations():
    rng, k = random.Random(3), 8
    sets = [set(rng.sample(range(30), rng.randint(0, 25))) for _ in range(30)]
    arrays, (left, right) = [
        np.array(sorted(values), np.uint64) for values in sets
    ], np.triu_indices(30, 1)
    pairs = [(sets[a], sets[b]) for a, b in zip(left, right)]
    assert compute_intersection_sizes(arrays)[left, right].tolist() == [
        len(a & b) for a, b in pairs
    ]
    match_counts = count_sketch_matches(
        [values[:k] for values in arrays], left, right, k
    )
    assert match_counts.tolist() == [
        len(a & b & set(sorted(a | b)[:k])) for a, b in pairs
    ]


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="k large enough"):
        BottomKSimilarity(threshold=0.1, k=8)
