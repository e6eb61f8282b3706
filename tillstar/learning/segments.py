"""Customer segmentation by clustering on recency, frequency and spend, as an alternative to fixed tier thresholds."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.learning.training import fit_and_save, log_feature
from tillstar.reports.rfm import RFM_METRICS

MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 0.01


def fit_segments(
    rfm_df: DataFrame, model_path: str, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Fit k-means on the output of `compute_rfm_metrics`, save the model, and add each customer's `segment`.

    The metrics are long-tailed and in different units, so they are log-transformed and standardised first.
    """
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
            predictionCol="segment",
        ),
    ]
    model = fit_and_save(stages, _with_log_features(rfm_df), "customer_id", model_path)
    return (
        assign_segments(rfm_df, model)
        if model
        else rfm_df.withColumn("segment", F.lit(None).cast("int"))
    )


def assign_segments(rfm_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Assign each customer to the nearest `segment` of a fitted model, as loaded with `PipelineModel.load`."""
    return model.transform(_with_log_features(rfm_df)).select(
        *rfm_df.columns, "segment"
    )


def _with_log_features(rfm_df: DataFrame) -> DataFrame:
    log_features = [log_feature(F.col(name)) for name in RFM_METRICS]
    return rfm_df.withColumn("logarithms", array_to_vector(F.array(log_features)))
