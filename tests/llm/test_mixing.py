"""Test source mixing against reference implementations of budget redistribution and slot-by-slot scheduling."""

import math
import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import assert_same_rows
from tillstar.llm.mixing import (
    GOLDEN_RATIO_CONJUGATE,
    Mixer,
    _find_slots_in_range,
    named_weights,
    repeating_weights,
)
from tillstar.sources.scratch import scratch_scope

SOURCES = ["", "B", "a", "￮", "\U0001f600", None]
MIXER = Mixer(
    repeating_weights((3, 1, 2)), budget=1.5, max_epochs=2, block_tokens=16, min_slots=1
)


def build_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(SOURCES, weights=[1, 20, 5, 8, 6, 9], k=400)
    rows = [
        (doc_id, " w\t" * rng.randrange(60), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        (400, "w " * 3_000, "B"),
        *((None, text, "a") for text in EDGE_CASE_TEXTS),
    ]


def compute_expected_targets(rows: list[tuple]) -> dict:
    sizes = {
        name: sum(
            len((text or "").encode().split())
            for _, text, source in rows
            if source == name
        )
        for name in SOURCES
    }
    weights, capped = dict(zip(SOURCES, [3, 1, 2] * 2)), {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 2.0 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return {name: (capped | shares)[name] for name in SOURCES}
        capped, weights = capped | newly_capped, {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


@pytest.fixture(scope="module")
def mix(spark):
    with scratch_scope():
        yield MIXER.plan(with_clashing_columns(documents(spark, build_corpus())))


def test_sources_meet_redistributed_targets_within_max_epochs(mix):
    usage = mix.usage().collect()
    targets = compute_expected_targets(build_corpus())
    assert len(usage) == len(build_corpus())
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target, abs=4 * 16
        )


def test_slots_follow_golden_ratio_sequence_with_fixed_block_size(mix):
    bounds = list(
        accumulate(
            round(target)
            for target in compute_expected_targets(build_corpus()).values()
        )
    )
    tokens_by_slot = Counter()
    for segment in mix.schedule.collect():
        assert (
            segment.source
            == SOURCES[
                bisect_right(
                    bounds, int(segment.slot * GOLDEN_RATIO_CONJUGATE % 1 * bounds[-1])
                )
            ]
        )
        tokens_by_slot[segment.slot] += segment.tokens
    assert max(tokens_by_slot.values()) == 16
    assert sum(tokens == 16 for tokens in tokens_by_slot.values()) >= math.ceil(
        bounds[-1] / 16
    ) - 2 * len(SOURCES)


def test_skewed_sources_meet_targets_in_golden_ratio_order(spark, either_join):
    rows = [(i, "w " * 1_000, "large") for i in range(100)]
    rows += [(100 + i, "w " * 200, f"tiny{i:02}") for i in range(100)] + [
        (200, "w", "word")
    ]
    targets = {"large": 140_001, **{f"tiny{i:02}": 400 for i in range(100)}, "word": 2}
    docs = documents(spark, [*rows, (201, "w", "unwanted")])
    mixer = Mixer(
        named_weights({"unwanted": 0}, others=1),
        budget=1.5,
        block_tokens=1024,
        min_slots=1,
    )
    plan = mixer.plan(docs)
    tokens_by_source = dict(
        plan.documents(docs).groupBy("source").sum("taken").collect()
    )
    assert (len(tokens_by_source), sum(tokens_by_source.values())) == (
        len(targets),
        sum(targets.values()),
    )
    assert tokens_by_source == targets

    names = list(targets)
    bounds = list(accumulate(targets.values()))
    remaining = Counter(targets)
    expected_schedule = {}
    slot = 0
    while remaining.total():
        source = names[
            bisect_right(bounds, int(slot * GOLDEN_RATIO_CONJUGATE % 1 * bounds[-1]))
        ]
        if tokens := min(1024, remaining[source]):
            expected_schedule[slot, source] = tokens
            remaining[source] -= tokens
        slot += 1
    slot_totals_df = plan.schedule.groupBy("slot", "source").sum("tokens")
    assert_same_rows(
        slot_totals_df, [(*key, tokens) for key, tokens in expected_schedule.items()]
    )


@pytest.mark.parametrize("tokens", [50, 10**6, 10**10, 10**14])
def test_finds_slots_for_single_token_range_at_any_mix_size(spark, tokens):
    numerator, denominator = GOLDEN_RATIO_CONJUGATE.as_integer_ratio()
    start = tokens // 1024
    position_col = F.pmod(F.col("id"), F.lit(tokens))
    slots_df = spark.range(-25, 25).select(
        position_col,
        _find_slots_in_range(start, position_col, position_col, F.lit(2), tokens),
    )
    for position, slots in slots_df.collect():
        assert len(set(slots)) == len(slots) >= 2 and min(slots) >= start
        assert {
            slot * numerator % denominator * tokens // denominator for slot in slots
        } == {position}


def test_segments_are_contiguous_from_document_start(mix):
    offsets = defaultdict(int)
    for segment in mix.schedule.orderBy("slot").collect():
        assert segment.first_token == offsets[segment.row, segment.epoch]
        offsets[segment.row, segment.epoch] += segment.tokens


def test_mixed_corpus_word_counts_match_usage(spark, mix):
    mixed_rows = mix.documents(
        with_clashing_columns(documents(spark, build_corpus()))
    ).collect()
    assert all(
        len(mixed_row.text.encode().split()) == mixed_row.taken
        for mixed_row in mixed_rows
    )
    token_diffs = Counter()
    for row in mix.usage().collect():
        token_diffs[row.doc_id] += row.taken
    for mixed_row in mixed_rows:
        token_diffs[mixed_row.doc_id] -= mixed_row.taken
    assert set(token_diffs.values()) == {0}


def test_mix_is_independent_of_row_order_partitioning_and_join_strategy(
    spark, mix, either_join
):
    assert_same_rows(
        MIXER.plan(documents(spark, build_corpus()[::-1]).repartition(5)).usage(),
        mix.usage(),
    )


def test_named_weights_with_unreachable_budget(spark):
    docs = documents(spark, [(1, "a b c", "books"), (2, "d e", "spam"), (3, "f", None)])
    usage_df = (
        Mixer(named_weights({"books": 1, "spam": -1}), budget=9).plan(docs).usage()
    )
    assert_same_rows(
        usage_df.select("doc_id", "target", "taken"),
        [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_tokens_returns_empty_mix(spark, rows):
    assert_same_rows(
        MIXER.plan(documents(spark, rows)).usage(),
        [(1, 0, 0, 0.0, 0, None)] * len(rows),
    )
