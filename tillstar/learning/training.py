"""Helpers for reproducible MLlib model training."""

import sys
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.sources.scratch import cached

MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 250_000


def log_feature(metric: Column) -> Column:
    """Return ln(1 + metric) for a long-tailed metric, clamping negative values to 0. The result is always finite."""
    # A single extreme price can overflow spend to infinity, which MLlib rejects, so cap it at the largest finite float.
    return F.log1p(F.least(F.greatest(metric, F.lit(0)), F.lit(sys.float_info.max)))


def fit_and_save(
    stages: Sequence[Estimator | Transformer],
    train_df: DataFrame,
    key: str,
    model_path: str,
) -> PipelineModel | None:
    """Fit the stages and store the model. Without examples there is no model.

    MLlib's random choices follow the layout of its input, so the examples are laid out by their unique key and their
    number alone. The same seed and rows then give the same model on any cluster.
    """
    row_count = train_df.count()
    if not row_count:
        return None
    num_partitions = max(MIN_PARTITIONS, row_count // ROWS_PER_PARTITION)
    with cached(
        train_df.repartition(num_partitions, key).sortWithinPartitions(key)
    ) as partitioned_df:
        model = Pipeline(stages=list(stages)).fit(partitioned_df)
    model.write().overwrite().save(model_path)
    # Reload the model: a freshly fitted one references the session through its training summary, so it cannot be
    # serialised for tasks.
    return PipelineModel.load(model_path)
