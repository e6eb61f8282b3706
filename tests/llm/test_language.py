"""Test language identification on held-out texts in synthetic languages."""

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
from tillstar.llm.language import SgdOptimizer, SubwordFeaturizer, train_language_model

ALPHABETS = {"north": "aeiklnstuvä", "south": "aeiolnstrcñ", "east": "аеонтс"}
VOCABULARIES = {
    name: generate_words(random.Random(name), 2_000, letters)
    for name, letters in ALPHABETS.items()
}
FAST_SGD = SgdOptimizer(steps=5_000)


def texts(seed: int, count: int, length: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = list(VOCABULARIES) * count
    return [
        (doc_id, generate_text(rng, VOCABULARIES[lang], length), "web", lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, text, None, lang) for text in EDGE_CASE_TEXTS for lang in (None, "north")
    ]
    return train_language_model(
        with_clashing_columns(documents(spark, texts(1, 100, 250) + edge_case_rows)),
        learner=FAST_SGD,
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = model.identify(documents(spark, texts(2, 50, 40))).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in rows)


def test_single_word_scores_are_calibrated(spark, model):
    predictions = model.identify(documents(spark, texts(3, 500, 1))).toPandas()
    is_correct = predictions["lang_pred"] == predictions["lang"]
    assert predictions["score"].mean() == pytest.approx(is_correct.mean(), abs=0.04)
    assert (
        is_correct[~predictions["rejected"]].mean()
        >= 0.97
        > is_correct[predictions["rejected"]].mean()
    )


def test_rejects_unknown_script(spark, model):
    rng = random.Random(4)
    greek_text = generate_text(rng, generate_words(rng, 50, "αβγδελ"), 200)
    (row,) = model.identify(
        create_numbered_docs(spark, [greek_text]), min_confidence=0
    ).collect()
    assert row.rejected and row.lang_pred in ALPHABETS


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(5)
    text = f"{generate_text(rng, VOCABULARIES['north'], 150_000)} {generate_text(rng, VOCABULARIES['south'], 500_000)}"
    assert collect_column_by_id(
        model.identify(create_numbered_docs(spark, [text])), "lang_pred"
    ) == ["south"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_clashing_columns(
        documents(
            spark, [(None, text, None, None) for text in [*EDGE_CASE_TEXTS, "12 €"]] * 2
        )
    )
    rows = model.identify(docs).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "one text", "web", "north")], "north")]
)
def test_trains_on_empty_or_single_document_corpus(spark, rows, expected):
    model = train_language_model(documents(spark, rows), learner=FAST_SGD)
    assert collect_column_by_id(
        model.identify(create_numbered_docs(spark, ["other words"])), "lang_pred"
    ) == [expected]
    assert model.identify(create_numbered_docs(spark, [])).collect() == []


def test_subwords_do_not_cross_word_boundaries():
    samples = ["a", "Ab, cde", "", "abcdefg " * 200_000]
    _, counts = SubwordFeaturizer().averages(
        pa.array(samples), np.zeros((2**18, 1), np.float32)
    )
    tokenized = [text.replace(",", "").split() for text in samples]
    assert counts.tolist() == [
        sum(max(len(word) + 3 - n, 0) for word in words for n in (3, 4, 5))
        for words in tokenized
    ]
