"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained on a bounded sample with FTRL-proximal (McMahan et al. 2013). L1 regularization zeroes out most of
the millions of weights, so the model can be broadcast and the corpus scored in one scan, without a shuffle.

During training, features are scaled by their log-count ratio (after Wang and Manning 2012), so L1 regularization keeps
the discriminative ones. Features more common in non-toxic texts get zero weight; otherwise enough benign padding could
mask any insult. A bounded length term compensates for long texts matching toxic features by chance.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import chunked_udf, iter_chunk_slices
from tillstar.llm.training import SampleLimit, get_consistent_labels, sigmoid
from tillstar.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    followed_by,
    find_member_indices,
    sorted_set,
)

log = logging.getLogger(__name__)

_PREFILTER_BITS = 18

# A feature's saturated count stays below this limit, however often it occurs in a text.
_COUNT_SATURATION_LIMIT = 3

# Pseudocount added to every feature in each class, so that rare features do not look discriminative by chance.
_SMOOTHING = 2

# The length term is 1 for a text of average length and always stays below this limit.
_LENGTH_SATURATION_LIMIT = 4


@dataclass(frozen=True)
class SkipGramFeaturizer:
    """Extract lowercased unigrams, bigrams, and skip-grams that skip up to `max_skip` words.

    Each word is also truncated to every length in `stem_bytes`, so that its inflected forms share weights.
    A repeated word gets an additional feature, because one mention may be harmless where several are not.
    """

    max_skip: int = 2
    stem_bytes: tuple[int, ...] = (5, 7)

    def hashed(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the 64-bit feature hashes of each text."""
        words = Words.of(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
        unigrams = words.hashes()
        feature_groups = [
            (0, unigrams),
            *((0, words.stems(length)) for length in self.stem_bytes),
        ]
        for distance in range(1, self.max_skip + 2):
            feature_groups.append(
                (
                    distance,
                    followed_by(unigrams[:-distance] + distance, unigrams[distance:]),
                )
            )

        def get_text_features(start: int, end: int) -> np.ndarray:
            ngrams = (
                hashes[start : max(start, end - distance)]
                for distance, hashes in feature_groups
            )
            return np.concatenate(
                [*ngrams, ~_find_duplicates(np.sort(unigrams[start:end]))]
            )

        return [
            get_text_features(start, end)
            for start, end in pairwise(words.bounds.tolist())
        ]


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal optimizer with per-coordinate learning rate `alpha / (beta + sqrt(sum of squared gradients))`.

    A weight stays exactly zero until the magnitude of its accumulated gradient exceeds `l1`.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 8

    def solve(
        self,
        examples: list[np.ndarray],
        labels: np.ndarray,
        num_features: int,
        values: list[np.ndarray] | None = None,
    ) -> np.ndarray:
        """Fit `num_features` weights to sparse examples given as feature indices. Feature `values` default to 1."""
        values = values or [np.ones(len(indices)) for indices in examples]
        z = np.zeros(num_features)
        grad_sq = np.zeros(num_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(examples)):
                indices = examples[row]
                prev_z = z[indices]
                prev_grad_sq = grad_sq[indices]
                weights = self._weights(prev_z, prev_grad_sq)
                gradient = (
                    sigmoid((weights * values[row]).sum()) - labels[row]
                ) * values[row]
                grad_sq[indices] = new_grad_sq = prev_grad_sq + gradient**2
                z[indices] = (
                    prev_z
                    + gradient
                    - (np.sqrt(new_grad_sq) - np.sqrt(prev_grad_sq))
                    / self.alpha
                    * weights
                )
        return self._weights(z, grad_sq)

    def _weights(self, z: np.ndarray, grad_sq: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding sorted feature hashes and their nonzero weights. Repeated features have saturating counts.

    A text's length is its feature count, normalized by `usual_length`, saturated, and weighted by `length_weight`.
    """

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    length_weight: float
    usual_length: float
    grams: SkipGramFeaturizer

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.features >> (64 - _PREFILTER_BITS)] = True
        logits = np.full(len(texts), self.intercept)
        for row, hashes in enumerate(self.grams.hashed(texts)):
            candidates = hashes[
                prefilter[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
            ]
            indices, counts = _count_features(self.features, candidates)
            length = _saturate(
                len(hashes) / self.usual_length, _LENGTH_SATURATION_LIMIT
            )
            logits[row] += (
                self.weights[indices] * counts
            ).sum() + self.length_weight * length
        return pa.array(sigmoid(logits))

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add a `score` from 0 to 1 for the full text, and `predicted`: 1 if the score is at least `threshold`, else 0.

        Null or empty text has no features and is scored by the intercept alone. Duplicate rows are preserved.
        """
        probability = chunked_udf(docs.sparkSession, self.probabilities, "double")(
            F.make_valid_utf8("text")
        )
        return docs.withColumn("score", probability).withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    sample_limit: SampleLimit = SampleLimit(rows=8_000),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    featurizer: SkipGramFeaturizer = SkipGramFeaturizer(),
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents labeled 1 (toxic) or 0 in `labels`.

    Null and conflicting labels are ignored. If there are no labeled documents, every text scores 0.5.
    """
    texts_df = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    sample = sample_limit.draw_labelled(
        texts_df, get_consistent_labels(labels, label_column)
    )
    is_toxic = sample["label"].to_numpy() == 1
    weights = sample["weight"].to_numpy()
    model = _fit(sample["text"].combine_chunks(), is_toxic, optimizer, featurizer)
    if is_toxic.all() or not is_toxic.any():
        log.warning(
            "toxicity cannot be learnt without both toxic and harmless examples"
        )
        return model
    # Correct the intercept: the two classes were sampled at different rates, which shifts all log-odds by a constant.
    return replace(
        model,
        intercept=model.intercept
        + np.log(weights[is_toxic].mean() / weights[~is_toxic].mean()),
    )


def _fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    optimizer: FtrlOptimizer,
    featurizer: SkipGramFeaturizer,
) -> ToxicityModel:
    """Fit a model on the features that occur in at least two texts."""

    def iter_feature_hashes() -> Iterator[np.ndarray]:
        return (
            hashes
            for chunk in iter_chunk_slices(texts)
            for hashes in featurizer.hashed(texts[chunk])
        )

    features = _find_recurring_features(iter_feature_hashes())
    feature_counts = [
        _count_features(features, hashes) for hashes in iter_feature_hashes()
    ]
    sizes = np.fromiter(map(len, iter_feature_hashes()), float)
    mean_size = sizes.mean() if sizes.any() else 1.0
    lengths = _saturate(sizes / mean_size, _LENGTH_SATURATION_LIMIT)
    # Center the length term, or it would absorb part of the intercept when all examples have the same length.
    length_center = lengths.sum() / max(len(lengths), 1)

    num_features = len(features)
    scales = _compute_log_count_ratios(feature_counts, is_toxic, num_features)
    examples = [
        np.append(indices, np.int32([num_features, num_features + 1]))
        for indices, _ in feature_counts
    ]
    values = [
        np.append(counts * scales[indices], [1, length]).astype(np.float32)
        for (indices, counts), length in zip(feature_counts, lengths - length_center)
    ]
    coefficients = optimizer.solve(examples, is_toxic, num_features + 2, values)
    weights = coefficients[:num_features] * scales
    length_weight = coefficients[-1]
    intercept = coefficients[num_features] - length_weight * length_center
    log.info(
        "%d of %d toxicity features have a weight",
        np.count_nonzero(weights),
        num_features,
    )
    return ToxicityModel(
        features[weights != 0],
        weights[weights != 0],
        intercept,
        length_weight,
        mean_size,
        featurizer,
    )


def _find_recurring_features(hashes_per_text: Iterator[np.ndarray]) -> np.ndarray:
    all_hashes = np.concatenate(
        [np.empty(0, np.uint64), *map(sorted_set, hashes_per_text)]
    )
    all_hashes.sort()
    return _find_duplicates(all_hashes)


def _find_duplicates(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_set(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])


def _count_features(
    features: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the features found in a text's hashes and their saturated counts (1, 1.5, 1.8, ...)."""
    indices, counts = np.unique(
        find_member_indices(features, np.sort(hashes)), return_counts=True
    )
    return indices.astype(np.int32), _saturate(counts, _COUNT_SATURATION_LIMIT).astype(
        np.float32
    )


def _saturate(values: np.ndarray | float, limit: int) -> np.ndarray | float:
    """Compress values so that they approach `limit` asymptotically, leaving 0 and 1 unchanged."""
    return limit * values / (values + limit - 1)


def _compute_log_count_ratios(
    feature_counts: list[tuple[np.ndarray, np.ndarray]],
    is_toxic: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Return half of each feature's toxic to non-toxic log-count ratio, or 0 if it is negative or a class is empty."""
    totals = np.zeros((2, num_features))
    for (indices, counts), label in zip(feature_counts, is_toxic.astype(int)):
        totals[label, indices] += counts
    class_totals = totals.sum(axis=1, keepdims=True)
    if not class_totals.all():
        return np.zeros(num_features)
    non_toxic_counts, toxic_counts = (
        totals * class_totals.sum() / class_totals + _SMOOTHING
    )
    return np.maximum(np.log(toxic_counts / non_toxic_counts) / 2, 0)
