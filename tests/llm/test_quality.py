"""Test the co-trained quality classifier on unlabelled documents, using synthetic spam."""

import random
from dataclasses import replace

import numpy as np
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
from tillstar.llm.quality import CoTrainer

LABELS_SCHEMA = "doc_id bigint, quality int"
GOOD, KNOWN_SPAM, OTHER_SPAM = (
    generate_words(random.Random(seed), 300) for seed in range(3)
)
CO_TRAINING = CoTrainer(rounds=2, confidence=0.8)


def generate_pages(seed: int, count: int, *page_types) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, vocabulary, 80), source)
        for doc_id, (vocabulary, source) in enumerate(page_types * count)
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels. Only one of the two spam types is labelled, and they share only their source."""
    docs = documents(
        spark,
        generate_pages(
            1, 200, (GOOD, "news"), (KNOWN_SPAM, "farm"), (OTHER_SPAM, "farm")
        ),
    )
    return docs, table(
        spark,
        [(doc_id, 1 - doc_id % 3) for doc_id in range(450) if doc_id % 3 < 2],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(corpus):
    return CO_TRAINING.fit(*corpus)


def test_classifies_unseen_documents(spark, model):
    unseen_docs = documents(
        spark, generate_pages(2, 50, (GOOD, "news"), (KNOWN_SPAM, "farm"))
    )
    assert (
        collect_column_by_id(model.score(unseen_docs), "accepted") == [True, False] * 50
    )
    assert (
        collect_column_by_id(model.keep_accepted(unseen_docs), "source")
        == ["news"] * 50
    )


def test_content_view_learns_unlabelled_spam_from_metadata_view(spark, corpus, model):
    new_site_docs = documents(spark, generate_pages(3, 50, (OTHER_SPAM, "new site")))
    baseline = replace(CO_TRAINING, rounds=0).fit(*corpus)
    baseline_score, cotrained_score = (
        np.mean(collect_column_by_id(clf.score(new_site_docs), "quality_score"))
        for clf in (baseline, model)
    )
    assert cotrained_score < min(0.5, baseline_score - 0.1)


def test_training_and_scoring_handle_edge_case_rows(spark, corpus):
    docs, labels = corpus
    edge_case_docs = documents(
        spark,
        [(id_, text, None, None) for id_ in (None, 1, 1) for text in EDGE_CASE_TEXTS],
    )
    noisy_labels = labels.union(
        table(spark, [(None, 1), (0, None), (3, 0)], LABELS_SCHEMA)
    )
    model = replace(CO_TRAINING, rounds=1).fit(
        with_clashing_columns(docs.union(edge_case_docs)),
        with_clashing_columns(noisy_labels),
    )
    rows = model.score(with_clashing_columns(edge_case_docs)).collect()
    assert len(rows) == 3 * len(EDGE_CASE_TEXTS)
    assert all(0 <= row.quality_score <= 1 for row in rows)
    assert {
        (row.quality_score, row.accepted)
        for row in rows
        if not (row.text or "").strip()
    } == {(0.0, False)}
    assert (
        model.keep_accepted(with_clashing_columns(edge_case_docs)).columns
        == with_clashing_columns(edge_case_docs).columns
    )


@pytest.mark.parametrize("marks", [[], [(0, 0)]])
def test_accepts_all_documents_with_words_when_a_label_class_is_missing(spark, marks):
    docs = create_numbered_docs(spark, ["some words", ""])
    scored_df = (
        CoTrainer()
        .fit(docs.limit(len(marks)), table(spark, marks, LABELS_SCHEMA))
        .score(docs)
    )
    assert (
        collect_column_by_id(scored_df, "quality_score"),
        collect_column_by_id(scored_df, "accepted"),
    ) == ([0.5, 0.0], [True, False])
