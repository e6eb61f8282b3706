"""Test tokenization and array expressions against plain Python implementations."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import lower_ascii
from tests.support import assert_same_rows, table
from tillstar.llm.arrays import cumulative_sum
from tillstar.llm.batches import CHUNK_BYTES, iter_chunk_slices
from tillstar.llm.training import SampleLimit, get_consistent_labels, calibrate, sigmoid
from tillstar.llm.words import ALL_BUT_WHITESPACE, Words


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text("aAb \n\x00\x1fé ", max_size=40), max_size=6))
def test_tokenization_matches_regex_without_hash_collisions(texts):
    expected = [re.findall(r"[^ \t-\r]+", lower_ascii(text)) for text in texts]
    all_tokens = [token.encode() for tokens in expected for token in tokens]
    words = Words.of(pa.array(texts, pa.string()), ALL_BUT_WHITESPACE)
    assert words.counts().tolist() == [len(tokens) for tokens in expected]
    assert words.spelled(np.arange(len(all_tokens))).to_pylist() == all_tokens
    assert (
        len(set(zip(all_tokens, words.hashes())))
        == len(set(all_tokens))
        == len(set(words.hashes()))
    )


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    texts = [a + b + c, a + c + b, b + a + c, a * 1000, a * 1000 + "\x00", a * 999 + b]
    assert len(set(Words.of(pa.array(texts), ALL_BUT_WHITESPACE).hashes())) == len(
        texts
    )


def test_chunks_cover_every_text_once():
    texts = pa.array(["a", None, "b" * 3 * CHUNK_BYTES, *["c" * 1000] * 2000])
    assert [
        text for chunk in iter_chunk_slices(texts) for text in texts[chunk].to_pylist()
    ] == texts.to_pylist()
    assert len(list(iter_chunk_slices(texts))) > 3


def test_cumulative_sum_handles_any_array_length(spark):
    arrays = [
        list(range(3, 3 + length)) for length in (0, 1, 2, 3, 4, 15, 16, 17, 5000)
    ]
    totals_df = table(
        spark, [(values,) for values in arrays], "values array<int>"
    ).select(cumulative_sum(F.col("values")))
    assert [row[0] for row in totals_df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_sample_is_bounded_deterministic_and_keeps_minority_class(spark):
    df = spark.range(5_000).select(
        F.col("id").alias("doc_id"), F.lit("ten bytes.").alias("text")
    )
    df = df.withColumn("label", (F.col("doc_id") < 20).cast("int"))
    sample = SampleLimit(rows=200).draw(df)
    assert sum(sample["label"].to_pylist()) == 20 < len(sample) <= 200
    assert 4_000 < sum(sample["weight"].to_pylist()) < 6_000
    assert SampleLimit(rows=200).draw(df.repartition(3)) == sample
    assert len(SampleLimit(rows=200, size=600).draw(df)) < 70


def test_drops_null_and_conflicting_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert_same_rows(
        get_consistent_labels(
            table(spark, labels, "doc_id bigint, toxic int"), "toxic"
        ),
        [(1, 1), (5, 0)],
    )


def test_calibration_recovers_true_probabilities_from_overconfident_scores():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=20_000)
    calibrator = calibrate(
        5 * logits[:, None] + 2, rng.random(20_000) < sigmoid(logits), np.ones(20_000)
    )
    assert (
        np.abs(sigmoid(calibrator(5 * logits[:, None] + 2)) - sigmoid(logits)).max()
        < 0.02
    )
