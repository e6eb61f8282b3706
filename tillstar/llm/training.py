"""Shared training utilities for the classifiers: bounded sampling and logistic calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SampleLimit:
    """Limits on a training sample: at most `rows` rows and approximately `size` bytes.

    Sampling is stratified: each label gets an equal share of both limits, so rare labels stay represented. Rows are
    selected by a hash of their ID, which makes the sample deterministic across partitionings and retries.
    """

    rows: int
    size: int = 16 * 2**20

    def draw(self, df: DataFrame, payload: str = "text", seed: int = 0) -> pa.Table:
        """Sample rows with a non-null `label`, in random order. `weight` is the inverse of the sampling rate."""
        return self._fetch(df.withColumn("weight", F.lit(1.0)), payload, seed)

    def draw_labelled(
        self, df: DataFrame, labels: DataFrame, payload: str = "text"
    ) -> pa.Table:
        """Sample like `draw`, joining labels from a separate table. Only the sampled labels are broadcast."""
        sampled_labels = self._thin(
            labels.withColumn("weight", F.lit(1.0)), F.lit(0), seed=-1
        )
        return self._fetch(
            df.join(F.broadcast(sampled_labels), "doc_id"), payload, seed=0
        )

    def _fetch(self, df: DataFrame, payload: str, seed: int) -> pa.Table:
        size = F.coalesce(F.octet_length(payload), F.lit(0))
        eligible_df = df.filter(F.col("label").isNotNull() & (size <= self.size))
        return self._thin(eligible_df, size, seed).toArrow().combine_chunks()

    def _thin(self, df: DataFrame, size: Column, seed: int) -> DataFrame:
        totals = df.groupBy("label").agg(F.count("*"), F.sum(size)).collect()
        if not totals:
            return df.limit(0)
        rates = [
            min(1.0, 1 / len(totals) / max(count / self.rows, total / self.size))
            for _, count, total in totals
        ]
        rate = F.map_from_arrays(
            F.lit([total.label for total in totals]), F.lit(rates)
        )[F.col("label")]
        sample_key = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", size), 11)
            / 2.0**53
            / rate
        )
        sampled_df = df.filter(sample_key < 1).withColumn(
            "weight", F.col("weight") / rate
        )
        return sampled_df.orderBy(sample_key, *df.columns).limit(self.rows)


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return `doc_id` and `label` for documents labeled 0 or 1, excluding those with conflicting labels."""
    valid_df = labels.select(
        "doc_id", F.col(column).try_cast("int").alias("mark")
    ).filter(F.col("mark").isin(0, 1))
    min_max_df = (
        valid_df.dropna()
        .groupBy("doc_id")
        .agg(F.min("mark").alias("label"), F.max("mark").alias("highest"))
    )
    return min_max_df.filter(F.col("label") == F.col("highest")).drop("highest")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds of any magnitude to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Linear:
    """Linear model that maps each row of features to log-odds."""

    slopes: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return (features * self.slopes).sum(axis=1) + self.intercept

    def then(self, scaling: "Linear") -> "Linear":
        """Compose this model with `scaling`, which takes this model's output as its only feature."""
        (slope,) = scaling.slopes
        return Linear(slope * self.slopes, slope * self.intercept + scaling.intercept)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float = 1.0
) -> Linear:
    """Fit ridge logistic regression by Newton's method. A weak prior keeps the intercept finite for any targets."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 0.01)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge @ candidate**2 / 2
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        predicted = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (predicted - targets)) + ridge * coefficients
        weighted_design = (
            design * np.sqrt(weights * predicted * (1 - predicted))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        if gradient @ step < 1e-4:
            break
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
    return Linear(coefficients[:-1], float(coefficients[-1]))


def calibrate(scores: np.ndarray, outcomes: np.ndarray, weights: np.ndarray) -> Linear:
    """Fit Platt scaling, mapping columns of out-of-sample scores to the log-odds of a positive outcome.

    Targets are smoothed slightly toward 0.5, so that perfectly separated scores do not yield probabilities of 0 or 1.
    """
    weights = weights / weights.mean() if len(weights) else weights
    positive_weight = weights[outcomes].sum()
    negative_weight = weights[~outcomes].sum()
    targets = np.where(
        outcomes,
        (positive_weight + 1) / (positive_weight + 2),
        1 / (negative_weight + 2),
    )
    return fit_logistic(scores, targets, weights, penalty=0.01)
