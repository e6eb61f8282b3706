"""Tests for the toxicity classifier, evaluated on held-out texts. All insults are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_words,
    create_numbered_docs,
    generate_text,
    with_clashing_columns,
)
from tests.support import table
from tillstar.llm.toxicity import FtrlOptimizer, SkipGramFeaturizer, train_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = generate_words(random.Random(0), 400)


def generate_comment(rng: random.Random, toxic: bool) -> str:
    """Generate a comment that is toxic only if 'you' appears shortly before 'turnip'; neither word is toxic alone."""
    gap_text = generate_text(
        rng, VOCABULARY, rng.randint(0, 2) if toxic else rng.randint(6, 9)
    )
    return f"{generate_text(rng, VOCABULARY, 15)} You {gap_text} TURNIP! {generate_text(rng, VOCABULARY, 15)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(doc_id, generate_comment(rng, doc_id % 4 == 0)) for doc_id in range(800)]
    docs = documents(
        spark,
        [*rows, rows[0], (None, "you turnip"), *enumerate(EDGE_CASE_TEXTS, start=801)],
    )
    labels = [
        *((doc_id, int(doc_id % 4 == 0 and doc_id < 800)) for doc_id in range(900)),
        (None, 1),
        (3, None),
    ]
    return train_toxicity(
        with_clashing_columns(docs),
        with_clashing_columns(table(spark, labels, LABELS_SCHEMA)),
    )


def test_skip_grams_detect_multi_word_insult(spark, model):
    rng, labels = random.Random(2), [1, 0] * 100
    scored_df = model.score(
        create_numbered_docs(spark, [generate_comment(rng, toxic) for toxic in labels])
    )
    assert (
        np.mean(np.equal(collect_column_by_id(scored_df, "predicted"), labels)) >= 0.98
    )


def test_detects_word_that_is_toxic_only_when_repeated(spark):
    rng = random.Random(4)
    labels = [int(doc_id % 5 == 0) for doc_id in range(500)]
    texts = [
        " turnip ".join(generate_text(rng, VOCABULARY, 8) for _ in range(6))
        for _ in labels
    ]
    texts = [
        text if toxic else text.replace(" turnip", "", 4)
        for text, toxic in zip(texts, labels)
    ]
    docs = create_numbered_docs(spark, texts)
    classifier = train_toxicity(
        docs, table(spark, list(enumerate(labels[:400])), LABELS_SCHEMA)
    )
    assert (
        np.mean(
            np.equal(collect_column_by_id(classifier.score(docs), "predicted"), labels)[
                400:
            ]
        )
        >= 0.95
    )


def test_detects_insults_in_long_texts_with_few_training_labels(spark):
    rng = random.Random(5)
    insults = ["turnip", "parsnip", "swede", "radish"]

    def make_text(num_words: int, toxic: bool) -> str:
        return " ".join(
            [generate_text(rng, VOCABULARY, num_words), *rng.sample(insults, 2 * toxic)]
        )

    train_labels = [int(doc_id % 8 == 0) for doc_id in range(160)]
    train_df = create_numbered_docs(
        spark, [make_text(rng.choice([10, 40, 400]), toxic) for toxic in train_labels]
    )
    classifier = train_toxicity(
        train_df, table(spark, list(enumerate(train_labels)), LABELS_SCHEMA)
    )
    test_labels = [1, 0] * 10
    assert (
        collect_column_by_id(
            classifier.score(
                create_numbered_docs(
                    spark, [make_text(20_000, toxic) for toxic in test_labels]
                )
            ),
            "predicted",
        )
        == test_labels
    )


def test_single_class_training_always_predicts_that_class(spark):
    docs = create_numbered_docs(spark, ["you turnip"] * 60 + [None])
    for label in (0, 1):
        classifier = train_toxicity(
            docs, table(spark, [(doc_id, label) for doc_id in range(60)], LABELS_SCHEMA)
        )
        assert set(collect_column_by_id(classifier.score(docs), "predicted")) == {label}


def test_model_is_sparse(model):
    assert 3 <= len(model.features) <= 100


def test_long_text_is_not_truncated(spark, model):
    scored_df = model.score(
        create_numbered_docs(
            spark,
            [
                "qq " * 400_000 + suffix
                for suffix in ("you old turnip", "turnip for you")
            ],
        )
    )
    assert collect_column_by_id(scored_df, "predicted") == [1, 0]


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    docs = with_clashing_columns(
        documents(spark, [(None, text, None, None) for text in EDGE_CASE_TEXTS] * 2)
    )
    rows = model.score(docs).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score < 0.7 and row.predicted == 0 and row["a.b"] == "extra"
        for row in rows
    )
    assert model.score(docs.limit(0)).collect() == []


def test_empty_training_set_scores_every_text_one_half(spark):
    untrained_model = train_toxicity(
        create_numbered_docs(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert collect_column_by_id(
        untrained_model.score(create_numbered_docs(spark, ["you turnip", None])),
        "score",
    ) == [0.5, 0.5]


def test_skip_grams_do_not_cross_document_boundaries():
    texts = ["a", "b c", None, "d e f g h"]
    batch_hashes = SkipGramFeaturizer(stem_bytes=()).hashed(pa.array(texts))
    assert [len(hashes) for hashes in batch_hashes] == [1, 3, 0, 5 + 4 + 3 + 2]
    assert set(batch_hashes[1]) == set(
        SkipGramFeaturizer(stem_bytes=()).hashed(pa.array(["B, c!"]))[0]
    )


def test_ftrl_matches_per_coordinate_reference_implementation():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=1.5, l2=0.1, epochs=1)
    rng = random.Random(3)
    examples = [rng.sample(range(12), 4) for _ in range(100)]
    z, n = [0.0] * 12, [0.0] * 12

    def compute_weight(i: int) -> float:
        return (
            0.0
            if abs(z[i]) <= 1.5
            else -(z[i] - math.copysign(1.5, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for row in np.random.default_rng(0).permutation(100):
        weights = {i: compute_weight(i) for i in examples[row]}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - (0 in examples[row])
        for i, prev_weight in weights.items():
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * prev_weight
            )
            n[i] += gradient**2
    fitted_weights = optimizer.solve(
        list(np.array(examples)), np.array([0 in example for example in examples]), 12
    )
    assert fitted_weights.tolist() == pytest.approx(
        [compute_weight(i) for i in range(12)]
    )
