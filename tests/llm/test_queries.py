"""Integration tests for the corpus queries and pipeline."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, get_physical_plan, table
from tillstar.llm import queries
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_feed

LABELS = "doc_id bigint, quality int, toxic int"
BENCHMARK = "item_id bigint, text string"


@pytest.mark.parametrize("name", queries.get_reference_sql())
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        getattr(queries, name)(spark, str(data_dir)),
        queries.get_reference_sql()[name],
        data_dir,
    )


def test_toxicity_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    eval_df = scores_df.where("held_out").join(
        read_feed(spark, data_dir, "labels"), "doc_id"
    )
    (_, non_toxic), (_, toxic) = eval_df.toPandas().groupby("toxic")
    assert toxic["predicted"].mean() > 0.75 and non_toxic["predicted"].mean() < 0.01
    assert (
        toxic["score"].to_numpy()[:, None] > non_toxic["score"].to_numpy()
    ).mean() > 0.97


def test_quality_accuracy_on_held_out_labels(spark, data_root, tmp_path):
    labels = read_feed(spark, str(data_root / "sf0.1"), "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    labels.where(~is_held_out).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    eval_df = queries.quality_scores(spark, str(tmp_path)).join(
        labels.where(is_held_out), "doc_id"
    )
    acceptance_rates = dict(
        eval_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert acceptance_rates[1] > 0.99 and acceptance_rates[0] < 0.05


def test_language_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.language_predictions(spark, data_dir).where("held_out")
    eval_df = predictions_df.join(read_feed(spark, data_dir, "documents"), "doc_id")
    assert (
        eval_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )


def test_loss_mask_covers_each_participant_turn_once(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    examples_df = queries.chat_perspectives(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(examples_df))
    participant_turn_count = (
        read_feed(spark, data_dir, "conversations")
        .where("role != 'system'")
        .distinct()
        .count()
    )
    assert examples_df.agg(F.sum(F.size("mask"))).first()[0] == participant_turn_count


def test_each_pipeline_stage_removes_only_expected_content(spark, tmp_path):
    # The documents, spam and benchmark item are all synthetic.
    rng = random.Random(1)
    vocabulary = generate_words(rng, 3_000)
    benchmark_item = " ".join(generate_words(rng, 20))
    texts = {doc_id: generate_text(rng, vocabulary, 150) for doc_id in range(160)}
    spam_ids = set(range(120, 160))
    duplicate_ids = {101, 102}
    contaminated_ids = {103}
    texts |= {doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in spam_ids}
    texts |= {
        101: texts[100],
        102: texts[100] + " the end",
        103: f"{texts[103]} {benchmark_item}",
    }
    rows = [
        (doc_id, text + "\nshared footer" * (doc_id < 50), f"site{doc_id % 12}")
        for doc_id, text in texts.items()
    ]
    rows += [rows[60], *((None, text, None) for text in EDGE_CASE_TEXTS[:3])]
    label_rows = [
        (doc_id, int(doc_id not in spam_ids), 0) for doc_id in range(0, 160, 2)
    ]
    table(spark, label_rows, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, [(1, benchmark_item)], BENCHMARK).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs = input_docs = with_clashing_columns(documents(spark, rows))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs[name] = docs.collect()

    ids = {
        name: sorted(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert ids["quality"] == ids["line_dedup"] == sorted([60, *set(texts) - spam_ids])
    assert [row.doc_id for row in outputs["line_dedup"] if "footer" in row.text] == [0]
    assert all(
        row.n_chars == len(row.text)
        for row in outputs["line_dedup"] + outputs["mixing"]
    )
    assert ids["near_dedup"] == sorted(set(texts) - spam_ids - duplicate_ids)
    assert ids["decontamination"] == sorted(
        set(texts) - spam_ids - duplicate_ids - contaminated_ids
    )
    word_counts = {
        name: sum(len(row.text.split()) for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["decontamination"], rel=0.01
    )


def test_pipeline_returns_empty_mix_for_empty_input(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS,
        "benchmark": BENCHMARK,
    }.items():
        table(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
