"""Materialization and caching of intermediate results that are reused and must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstar.session import is_local
from tillstar.sources.filesystem import TemporaryDirectory

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

_scoped_temp_dirs: ContextVar[list[TemporaryDirectory]] = ContextVar("scratch_folders")


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SCRATCH_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the cluster's shared checkpoint directory and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is no scope.
    """
    temp_dir = TemporaryDirectory(spark, _get_scratch_root(spark), prefix)
    _scoped_temp_dirs.get([]).append(temp_dir)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created within the block."""
    temp_dirs: list[TemporaryDirectory] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage."""
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like `materialize`, but also return the values of the given aggregates, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[agg.alias(f"_{i}") for i, agg in enumerate(aggregates)]
        )
    )
    return materialized_df, [observation.get[f"_{i}"] for i in range(len(aggregates))]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and unpersist it on exit. Lost blocks are recomputed from the source."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
