"""Document quality scoring with co-training (Blum and Mitchell 1998).

One classifier uses content features and the other uses only page metadata. Both are first trained on a bounded sample
of labelled documents. In each round, each classifier scores all remaining documents, and its high-confidence
predictions become pseudo-labels for the other. The two calibrated views are then combined into a single score.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from string import ascii_uppercase, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import chunked_udf, struct_array
from tillstar.llm.training import (
    Linear,
    SampleLimit,
    get_consistent_labels,
    calibrate,
    fit_logistic,
    sigmoid,
)
from tillstar.llm.words import ALL_BUT_WHITESPACE, Words, mix64, sorted_set, encode_utf8
from tillstar.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

_WORD_BUCKETS = 256
_ENDING_BUCKETS = 128
_TAG_BUCKETS = 64
_CHARACTER_CLASSES = ("\n", whitespace, ascii_uppercase, digits, punctuation)
_NUM_CONTENT_FEATURES = _WORD_BUCKETS + _ENDING_BUCKETS + 2
_NUM_FEATURES = _NUM_CONTENT_FEATURES + _TAG_BUCKETS + len(_CHARACTER_CLASSES) + 2

# The feature matrix columns used by each classifier.
FEATURE_VIEWS = {
    "content": slice(0, _NUM_CONTENT_FEATURES),
    "metadata": slice(_NUM_CONTENT_FEATURES, _NUM_FEATURES),
}

# Smoothing terms added to ratio denominators so that very short texts provide only weak evidence.
_EXTRA_WORDS, _EXTRA_BYTES = 4, 24


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return the relative frequencies of hashed words, hashed two-byte suffixes and repeated words in each text."""
    words = Words.of(texts, ALL_BUT_WHITESPACE)
    word_hashes = words.hashes()
    word_ends = words.edges[1::2]
    row_indices = np.repeat(np.arange(len(texts)), words.counts())
    suffix_hashes = mix64(
        words.data[word_ends - 2].astype(np.uint64) << 8 | words.data[word_ends - 1]
    )

    def histogram(values: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = row_indices * num_buckets + (values % num_buckets).view(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * num_buckets).reshape(
            -1, num_buckets
        )

    hashes_by_text = [
        word_hashes[start:end] for start, end in pairwise(words.bounds.tolist())
    ]
    consecutive_repeats = [
        np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in hashes_by_text
    ]
    total_repeats = [len(hashes) - len(sorted_set(hashes)) for hashes in hashes_by_text]
    counts = [
        histogram(word_hashes, _WORD_BUCKETS),
        histogram(suffix_hashes, _ENDING_BUCKETS),
        consecutive_repeats,
        total_repeats,
    ]
    return np.sqrt(np.column_stack(counts) / (words.counts()[:, None] + _EXTRA_WORDS))


def extract_metadata_features(texts: pa.Array, tags: Sequence[pa.Array]) -> np.ndarray:
    """Return metadata features for each text: hashed tags, character class ratios, compressibility and size."""
    encoded_texts = encode_utf8(texts)
    codec = pa.Codec("lz4_raw")
    sizes = np.array([len(text) for text in encoded_texts])
    bytes_saved = np.maximum(
        sizes - [codec.compress(text).size for text in encoded_texts], 0
    )
    byte_counts = np.reshape(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in encoded_texts
        ],
        (-1, 256),
    )
    char_class_counts = [
        byte_counts[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_CLASSES
    ]
    ratios = np.column_stack([*char_class_counts, bytes_saved]) / (
        sizes[:, None] + _EXTRA_BYTES
    )
    tag_features = np.zeros((len(texts), _TAG_BUCKETS))
    for tag in tags:
        tag_features[np.arange(len(texts)), tag.to_numpy() % _TAG_BUCKETS] = 0.25
    return np.column_stack([tag_features, np.sqrt(ratios), np.log2(sizes + 1) / 32])


def feature_bytes(texts: pa.Array, *tags: pa.Array) -> pa.Array:
    """Encode both views of each document, quantized to one byte per feature. Documents without words are null."""
    features = np.column_stack(
        [extract_content_features(texts), extract_metadata_features(texts, tags)]
    )
    has_words = features[:, FEATURE_VIEWS["content"]].any(axis=1)
    quantized = np.rint(255 * features).astype(np.uint8)
    return pa.array([row.tobytes() for row in quantized], pa.binary(), mask=~has_words)


def _decode_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    buffer = b"".join(row or bytes(_NUM_FEATURES) for row in features.to_pylist())
    return np.frombuffer(buffer, np.uint8).reshape(-1, _NUM_FEATURES) / 255


def _feature_input_columns(metadata_columns: Sequence[str]) -> list[Column]:
    return [
        F.col("text"),
        *(F.xxhash64(F.lit(name), name) for name in metadata_columns),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Holds a model per view for the calibrated log-odds that a document is good, and a calibrator for their sum."""

    metadata: tuple[str, ...]
    views: dict[str, Linear]
    combined: Linear

    def opinions(self, features: pa.Array) -> pa.Array:
        """Return the probability that each document is good, separately for each view."""
        matrix = _decode_feature_matrix(features)
        return struct_array(
            **{
                name: sigmoid(view(matrix[:, FEATURE_VIEWS[name]]))
                for name, view in self.views.items()
            }
        )

    def probabilities(self, texts: pa.Array, *tags: pa.Array) -> pa.Array:
        """Return the probability that each document is good, combining both views."""
        features = feature_bytes(texts, *tags)
        probabilities = sigmoid(
            self.combined(
                _sum_view_logits(self.views, _decode_feature_matrix(features))
            )
        )
        return pc.if_else(features.is_valid(), probabilities, 0.0)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a `quality_score` from 0 to 1 and an `accepted` flag (score at or above `threshold`) to each row.

        Null texts and texts without words score 0. Null tags are treated as regular values. Duplicate rows are kept.
        """
        score = chunked_udf(docs.sparkSession, self.probabilities, "double")(
            *_feature_input_columns(self.metadata)
        )
        return docs.withColumn("quality_score", score).withColumn(
            "accepted", F.col("quality_score") >= threshold
        )

    def keep_accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that `score` accepts, leaving them unchanged."""
        score = chunked_udf(docs.sparkSession, self.probabilities, "double")(
            *_feature_input_columns(self.metadata)
        )
        return docs.filter(score >= threshold)


def _sum_view_logits(views: dict[str, Linear], matrix: np.ndarray) -> np.ndarray:
    return sum(
        (view(matrix[:, FEATURE_VIEWS[name]]) for name, view in views.items()),
        np.zeros(len(matrix)),
    )[:, None]


@dataclass(frozen=True)
class CoTrainer:
    """Co-trains the content and metadata classifiers. `metadata` lists the columns used as categorical tags.

    A third of the `labelled` sample is held out for calibration. In round r, the views exchange up to r times
    `exchanged` pseudo-labels that meet the `confidence` threshold. These replace the previous round's pseudo-labels, so
    early mistakes can be corrected. `trust` is the sample weight of a pseudo-label relative to a true label.
    """

    metadata: tuple[str, ...] = ("source", "lang")
    labelled: SampleLimit = SampleLimit(rows=6_000)
    exchanged: SampleLimit = SampleLimit(rows=1_000)
    rounds: int = 3
    confidence: float = 0.95
    trust: float = 0.5
    penalty: float = 0.05

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_column: str = "quality"
    ) -> QualityModel:
        """Train on the documents that `labels` marks as 1 (good) or 0 (bad), and on the remaining unlabelled ones.

        Null and conflicting labels are ignored. If either class has fewer than three examples, log a warning and return
        a constant model that scores every document with words 0.5, which the default threshold accepts.
        """
        spark = docs.sparkSession
        features = chunked_udf(spark, feature_bytes, "binary")(
            *_feature_input_columns(self.metadata)
        )
        with scratch_scope():
            featurized = materialize(
                docs.select("doc_id", features.alias("features"))
            ).dropna(subset="features")
            labelled_sample = self.labelled.draw_labelled(
                featurized, get_consistent_labels(labels, label_column), "features"
            )
            labelled_sample = labelled_sample.sort_by("label")
            if np.bincount(labelled_sample["label"].to_numpy(), minlength=2).min() < 3:
                log.warning(
                    "quality cannot be learnt without three good and three bad examples"
                )
                return QualityModel(self.metadata, {}, Linear(np.zeros(1), 0.0))
            calibration_mask = np.arange(len(labelled_sample)) % 3 == 2
            training = labelled_sample.filter(~calibration_mask)
            calibration = labelled_sample.filter(calibration_mask)

            labelled_ids = F.broadcast(
                spark.createDataFrame(labelled_sample.select(["doc_id"]))
            )
            unlabelled = featurized.join(labelled_ids, "doc_id", "left_anti")
            model = self._train(
                training, calibration, dict.fromkeys(FEATURE_VIEWS, training[:0])
            )
            for round_number in range(1, self.rounds + 1):
                model = self._train(
                    training,
                    calibration,
                    self._exchange(model, unlabelled, round_number),
                )
            return model

    def _exchange(
        self, model: QualityModel, unlabelled: DataFrame, round_number: int
    ) -> dict[str, pa.Table]:
        """Sample each view's pseudo-labels from the other view's confident predictions, skipping confident conflicts."""
        predict_udf = chunked_udf(
            unlabelled.sparkSession,
            model.opinions,
            ", ".join(f"{name} double" for name in FEATURE_VIEWS),
        )

        def confident_label(view: str) -> Column:
            probability = F.col("opinions")[view]
            return F.when(probability >= self.confidence, 1).when(
                probability <= 1 - self.confidence, 0
            )

        def build_pseudo_label(teacher: str, student: str) -> Column:
            label = F.when(
                F.coalesce(confident_label(student), confident_label(teacher))
                == confident_label(teacher),
                confident_label(teacher),
            )
            return F.struct(F.lit(student).alias("pupil"), label.alias("label"))

        pseudo_labels = F.inline(
            F.array(
                build_pseudo_label("content", "metadata"),
                build_pseudo_label("metadata", "content"),
            )
        )
        candidates = unlabelled.withColumn("opinions", predict_udf("features")).select(
            "doc_id", "features", pseudo_labels
        )
        sample = replace(self.exchanged, rows=round_number * self.exchanged.rows).draw(
            candidates, "features", seed=round_number
        )
        log.info("the views exchange %d pseudo-labels", len(sample))
        return {
            name: sample.filter(pc.field("pupil") == name) for name in FEATURE_VIEWS
        }

    def _train(
        self,
        training: pa.Table,
        calibration: pa.Table,
        pseudo_labels: dict[str, pa.Table],
    ) -> QualityModel:
        holdout_features = _decode_feature_matrix(calibration["features"])
        is_good = calibration["label"].to_numpy() == 1
        holdout_weights = calibration["weight"].to_numpy()
        views = {}
        for name, columns in FEATURE_VIEWS.items():
            examples = pa.concat_tables(
                [
                    table.select(["features", "label"])
                    for table in (training, pseudo_labels[name])
                ]
            )
            weights = np.where(
                np.arange(len(examples)) < len(training), 1.0, self.trust
            )
            uncalibrated = fit_logistic(
                _decode_feature_matrix(examples["features"])[:, columns],
                examples["label"].to_numpy(),
                weights,
                self.penalty,
            )
            views[name] = uncalibrated.then(
                calibrate(
                    uncalibrated(holdout_features[:, columns])[:, None],
                    is_good,
                    holdout_weights,
                )
            )
        return QualityModel(
            self.metadata,
            views,
            calibrate(
                _sum_view_logits(views, holdout_features), is_good, holdout_weights
            ),
        )
