"""Corpus queries that run the operators with production settings on a directory of Parquet tables."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.boilerplate import BoilerplateRemover
from tillstar.llm.bottom_k import BottomKSimilarity
from tillstar.llm.chat import PerspectiveRotation
from tillstar.llm.decontamination import Decontaminator
from tillstar.llm.language import train_language_model
from tillstar.llm.mixing import Mixer, repeating_weights
from tillstar.llm.near_duplicates import NearDuplicateDetector
from tillstar.llm.quality import CoTrainer
from tillstar.llm.secret_scan import COPIED, KNOWN_FORMAT_DETECTORS, LIVE, SecretScanner
from tillstar.llm.toxicity import train_toxicity
from tillstar.sources.tables import read_feed

TRAINING_MIX = Mixer(repeating_weights((3, 1, 2)), budget=1.5, max_epochs=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the labels are `held_out` of training to measure accuracy."""
    docs = read_feed(spark, data_dir, "documents")
    held_out = _is_in_fold(1, folds=3)
    model = train_toxicity(docs, read_feed(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag those that are good enough to train on."""
    docs = read_feed(spark, data_dir, "documents")
    model = CoTrainer().fit(docs, read_feed(spark, data_dir, "labels"))
    return model.score(docs).select(
        "doc_id", F.col("quality_score").alias("score"), F.col("accepted").alias("kept")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with the spans to train on."""
    return PerspectiveRotation().render(read_feed(spark, data_dir, "conversations"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans to redact, formatted as `kind:start:end`, and the count of each kind.

    Every known-format match produces a span, and `base_sha256` is a digest of those spans. A `live` span is added for
    each value, from a known-format or heuristic detector, that has few owners and looks like a working credential.
    """
    kinds = [detector.kind for detector in KNOWN_FORMAT_DETECTORS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def build_span(kind: Column, start: Column, end: Column) -> Column:
        rank = F.array_position(F.lit([*kinds, LIVE]), kind)
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            F.concat_ws(":", kind, start, end).alias("label"),
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(",", F.array_distinct(F.sort_array(spans)["label"]))

    base_spans = F.transform(
        filter_findings("kind", *kinds),
        lambda x: build_span(x["kind"], x["start"], x["end"]),
    )
    live_spans = F.transform(
        filter_findings("verdict", LIVE),
        lambda x: build_span(F.lit(LIVE), x["value_start"], x["end"]),
    )
    secrets = {
        verdict: F.array_distinct(filter_findings("verdict", verdict)["secret_sha256"])
        for verdict in (LIVE, COPIED)
    }
    scanned_df = SecretScanner().scan(read_feed(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id",
        *(_count(filter_findings("kind", kind)).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.concat(base_spans, live_spans)).alias("spans"),
        *(
            _count(values).alias(f"{verdict}_secrets")
            for verdict, values in secrets.items()
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark passages, with a digest of the matched item IDs."""
    hits_df = Decontaminator().find(
        read_feed(spark, data_dir, "documents"), read_feed(spark, data_dir, "benchmark")
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        _count(F.col("hit_words")).alias("n_hit"),
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return TRAINING_MIX.plan(read_feed(spark, data_dir, "documents")).usage()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    docs = read_feed(spark, data_dir, "documents")
    held_out = _is_in_fold(2, folds=4)
    predictions_df = train_language_model(docs.filter(~held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by two-word shingles and flag the one to keep in each group."""
    return NearDuplicateDetector(BottomKSimilarity(shingle_words=2)).components(
        read_feed(spark, data_dir, "documents")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with boilerplate (lines shared by many sources) removed."""
    cleaned_df = BoilerplateRemover().remove(read_feed(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def get_reference_sql() -> dict[str, str]:
    """Return the DuckDB reference SQL, keyed by query name, for queries whose results can be expressed exactly."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*.sql"))
    }


def _is_in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns a row to `fold`. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _count(values: Column) -> Column:
    return F.size(values).cast("bigint")
