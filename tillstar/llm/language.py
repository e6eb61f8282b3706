"""Language identification: averaged embeddings of hashed subwords with a linear softmax layer (Joulin et al. 2016).

The model is trained with stochastic gradient descent on a bounded sample. Part of the sample is held out to calibrate
confidence scores and to fit a threshold for detecting unknown languages. The model size is fixed by the number of hash
buckets, so the model is broadcast and the corpus is labelled in a single scan, without a shuffle.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import cycle, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    CHUNK_BYTES,
    chunked_udf,
    iter_chunk_slices,
    struct_array,
)
from tillstar.llm.rows import pack_documents, unpack_documents
from tillstar.llm.training import SampleLimit
from tillstar.llm.words import (
    SPACE_BYTE,
    PREFIX_BYTE_MASKS,
    GOLDEN,
    LETTERS,
    sliding_uint64_view,
    concat_texts,
)

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "language string, probability double, foreign boolean"

# Passage lengths cycle through these word counts so that the model is trained on both short and long inputs.
_PASSAGE_WORD_COUNTS = (128, 1, 32, 2, 8, 64, 4, 16)

# Every n-th sampled document is held out from training and used for calibration.
_CALIBRATE_EVERY = 5


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashes the byte n-grams (n = 3 to `longest`) of each lower-cased, space-padded word into `2**bits` buckets."""

    longest: int = 5
    bits: int = 18

    def averages(
        self, texts: pa.Array, embeddings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean subword embedding and the subword count of each text."""
        sums = np.zeros((len(texts), embeddings.shape[1]))
        counts = np.zeros(len(texts))
        for buckets, bounds in self._hashed(texts):
            non_empty = np.flatnonzero(np.diff(bounds))
            sums[non_empty] += np.add.reduceat(
                embeddings.take(buckets, axis=0), bounds[non_empty]
            )
            counts += np.diff(bounds)
        return sums / np.maximum(counts, 1)[:, None], counts

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct buckets of each text and their relative frequencies."""
        for chunk in iter_chunk_slices(texts):
            row_keys = np.arange(len(texts[chunk]) + 1) << self.bits
            keys = [
                np.repeat(row_keys[:-1], np.diff(bounds)) | buckets
                for buckets, bounds in self._hashed(texts[chunk])
            ]
            keys, counts = np.unique(
                np.concatenate([row_keys[:0], *keys]), return_counts=True
            )
            buckets, counts = (keys % 2**self.bits).astype(np.int32), counts.astype(
                np.float32
            )
            for start, end in pairwise(np.searchsorted(keys, row_keys)):
                yield buckets[start:end], counts[start:end] / max(
                    counts[start:end].sum(), 1
                )

    def _hashed(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield subword bucket ids in batches of bounded size, each with the offsets that delimit its texts."""
        data, offsets = concat_texts(pc.utf8_lower(texts), LETTERS)
        for chunk_start in range(0, offsets[-1], 2 * CHUNK_BYTES):
            chunk_end = min(chunk_start + 2 * CHUNK_BYTES, offsets[-1])
            windows = sliding_uint64_view(data)[chunk_start:chunk_end].copy()
            within_word = np.ones(chunk_end - chunk_start, bool)
            for length in range(3, self.longest + 1):
                within_word &= (
                    data[chunk_start + length - 2 : chunk_end + length - 2]
                    != SPACE_BYTE
                )
                starts = np.flatnonzero(within_word)
                buckets = (windows[starts] & PREFIX_BYTE_MASKS[length]) * GOLDEN >> (
                    64 - self.bits
                )
                yield buckets.view(np.int64), np.searchsorted(
                    starts, offsets - chunk_start
                )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over averaged subword embeddings.

    Each row of `table` holds a bucket's embedding followed by a flag that is 1 if the bucket was seen in training.
    `output` holds the softmax layer weights. Averaging discards the text length, so logits are scaled by
    `sharpness * subword_count ** growth`. A text whose coverage (the fraction of its subwords seen in training) is
    below `least_familiar` is treated as an unknown language.
    """

    languages: list[str]
    subwords: SubwordFeaturizer
    table: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    least_familiar: float = 0.0

    def calibrated(
        self, texts: pa.Array, labels: np.ndarray, false_rejection_rate: float
    ) -> "LanguageModel":
        """Return the model with the logit scaling that maximizes the likelihood of the held-out texts.

        The coverage threshold is set so that at most `false_rejection_rate` of them are flagged as foreign.
        """
        logits, coverage, counts = self._evidence(texts)
        logits, coverage, counts, labels = (
            values[counts > 0] for values in (logits, coverage, counts, labels)
        )
        if not len(labels):
            return self

        def log_likelihood(model: LanguageModel) -> float:
            return np.log(
                model._probabilities(logits, counts)[np.arange(len(labels)), labels]
                + 1e-9
            ).sum()

        # Subwords of unknown languages hit seen buckets through hash collisions. Set the threshold between that
        # baseline and the coverage of known-language texts.
        collision_rate = self.table[:, -1].mean()
        known_coverage = np.quantile(coverage, false_rejection_rate)
        base_model = replace(
            self,
            least_familiar=float(
                min(known_coverage, (collision_rate + known_coverage) / 2)
            ),
        )
        param_grid = product(np.geomspace(0.004, 4, 31), np.linspace(0, 1, 5))
        return max(
            (
                replace(base_model, sharpness=scale, growth=exponent)
                for scale, exponent in param_grid
            ),
            key=log_likelihood,
        )

    def predictions(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely `language`, its `probability`, and a `foreign` (unknown language) flag."""
        logits, coverage, counts = self._evidence(texts)
        probabilities = self._probabilities(logits, counts)
        return struct_array(
            language=pa.array(self.languages).take(probabilities.argmax(axis=1)),
            probability=probabilities.max(axis=1),
            foreign=coverage < self.least_familiar,
        )

    def identify(self, docs: DataFrame, min_confidence: float = 0.9) -> DataFrame:
        """Add the most likely language of the full text (`lang_pred`), its `score` and a `rejected` flag to each row.

        The score is the calibrated probability that the prediction is correct. A prediction is rejected if the score
        is below `min_confidence` or the text is flagged as foreign. Texts that are null or contain no letters are
        labelled `und`, score 0 and are rejected, as are all texts if the model was trained on no languages. Ties are
        broken by language name.
        """
        predict_udf = chunked_udf(
            docs.sparkSession, self.predictions, _PREDICTION_SCHEMA
        )
        text = F.make_valid_utf8("doc.text")
        prediction = F.col("found")
        is_determined = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & (
            prediction["language"] != UNDETERMINED
        )
        output_columns = {
            "lang_pred": F.when(is_determined, prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(is_determined, prediction["probability"]).otherwise(0.0),
            "rejected": ~is_determined
            | prediction["foreign"]
            | (prediction["probability"] < min_confidence),
        }
        return unpack_documents(
            pack_documents(docs).withColumn("found", predict_udf(text)), output_columns
        )

    def _evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        averages, counts = self.subwords.averages(texts, self.table)
        return averages[:, :-1] @ self.output, averages[:, -1], counts

    def _probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(logits * self.sharpness * counts[:, None] ** self.growth)


@dataclass(frozen=True)
class SgdOptimizer:
    """Stochastic gradient descent with one passage per step and a learning rate that decays linearly to zero."""

    dimensions: int = 16
    rate: float = 1.0
    steps: int = 30_000

    def solve(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        languages: list[str],
        featurizer: SubwordFeaturizer,
    ) -> LanguageModel:
        """Train an uncalibrated model. `labels` holds each text's index into `languages`."""
        examples = [
            (*bag, label)
            for bag, label in zip(featurizer.bags(texts), labels)
            if len(bag[0])
        ]
        rng = np.random.default_rng(0)
        embeddings = np.zeros((2**featurizer.bits, self.dimensions), np.float32)
        output_weights = (
            rng.standard_normal((self.dimensions, len(languages)), np.float32)
            / self.dimensions**0.5
        )
        seen = np.zeros(2**featurizer.bits, np.float32)
        for step, index in zip(
            range(self.steps), cycle(rng.permutation(len(examples)))
        ):
            buckets, frequencies, label = examples[index]
            vectors = embeddings.take(buckets, axis=0)
            hidden = frequencies @ vectors
            gradient = softmax(hidden @ output_weights)
            gradient[label] -= 1
            gradient *= self.rate * (1 - step / self.steps)
            embeddings[buckets], seen[buckets] = (
                vectors - frequencies[:, None] * (output_weights @ gradient),
                1,
            )
            output_weights -= hidden[:, None] * gradient
        if len(languages) < self.dimensions:
            # Both layers are linear, so merging them preserves the logits and leaves fewer columns to average.
            embeddings = embeddings @ output_weights
            output_weights = np.eye(len(languages))
        return LanguageModel(
            languages, featurizer, np.column_stack([embeddings, seen]), output_weights
        )


def train_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    sample_limit: SampleLimit = SampleLimit(rows=20_000, size=6 * 2**20),
    learner: SgdOptimizer = SgdOptimizer(),
    featurizer: SubwordFeaturizer = SubwordFeaturizer(),
    false_rejection_rate: float = 0.002,
) -> LanguageModel:
    """Train and calibrate a model on the full texts of a bounded sample of documents with a non-null language."""
    label = F.col(label_column).cast("string").alias("label")
    sample = sample_limit.draw(
        docs.select("doc_id", F.make_valid_utf8("text").alias("text"), label).dropna(
            subset="text"
        )
    )
    languages = sorted(set(sample["label"].to_pylist()))
    if not languages:
        log.warning("no document has both a text and a language to learn from")
    texts_by_language = [
        sample.filter(pc.field("label") == name)["text"].to_pylist()
        for name in languages
    ]
    model = learner.solve(
        *_extract_passages(texts_by_language, calibration=False),
        languages or [UNDETERMINED],
        featurizer,
    )
    return model.calibrated(
        *_extract_passages(texts_by_language, calibration=True), false_rejection_rate
    )


def _extract_passages(
    texts_by_language: list[list[str]], calibration: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return the passages of the training or calibration split, along with their language indices."""
    passages = []
    labels = []
    lengths = cycle(_PASSAGE_WORD_COUNTS)
    for language_index, texts in enumerate(texts_by_language):
        for text_number, text in enumerate(texts, start=1):
            words = (
                text.split()
                if (text_number % _CALIBRATE_EVERY == 0) == calibration
                else []
            )
            start = 0
            while start < len(words):
                end = start + next(lengths)
                passages.append(" ".join(words[start:end]))
                labels.append(language_index)
                start = end
    return pa.array(passages, pa.string()), np.array(labels, np.int64)
