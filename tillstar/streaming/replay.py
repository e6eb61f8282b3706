"""Replay static data through a streaming job to backfill its output or test it on historical data.

The data's date range is split into equal chunks. After each chunk arrives, the job restarts from its checkpoint,
processes the available data and stops.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.calendar import DateRange, compute_date_range
from tillstar.session import run_concurrently
from tillstar.sources.archive import extract_archive
from tillstar.sources.landing import DEPOT_FILE_GLOB, folder_date, stream_landing
from tillstar.sources.scratch import scratch_folder, scratch_scope
from tillstar.sources.tables import create_stream_reader
from tillstar.streaming.job import StreamJob


def replay_tables(
    job: StreamJob, tables: Sequence[tuple[DataFrame, str]], num_chunks: int = 3
) -> None:
    """Replay tables through a new job in the order of their time columns, which must not contain nulls."""
    spark = tables[0][0].sparkSession
    dates = reduce(
        DataFrame.union,
        [
            df.select(F.col(time_column).cast("date").alias("day"))
            for df, time_column in tables
        ],
    )
    with scratch_scope():
        source_dirs = [scratch_folder(spark, "feed") for _ in tables]
        write_tasks = [
            partial(
                df.filter(
                    (F.col(time_column) >= start) & (F.col(time_column) < end)
                ).write.parquet,
                f"{source_dir}/{chunk_index}",
            )
            for chunk_index, (start, end) in enumerate(
                _split_date_range(compute_date_range(dates, "day"), num_chunks)
            )
            for (df, time_column), source_dir in zip(tables, source_dirs)
        ]
        run_concurrently(spark, write_tasks)
        readers = [create_stream_reader(spark).schema(df.schema) for df, _ in tables]
        # All chunks are written up front, so each run widens the glob pattern to expose one more of them.
        for chunk_index in range(num_chunks):
            chunk_glob = "{" + ",".join(map(str, range(chunk_index + 1))) + "}"
            streams = [
                reader.parquet(f"{source_dir}/{chunk_glob}")
                for reader, source_dir in zip(readers, source_dirs)
            ]
            job.start(*streams).awaitTermination()


def replay_files(job: StreamJob, files: DataFrame, num_chunks: int = 3) -> None:
    """Replay an archive of depot files (`file_path`, `file_text`) by folder date, with undated files in the first chunk."""
    spark = files.sparkSession
    dated_files = files.withColumn(
        "day", folder_date(F.col("file_path")).try_cast("date")
    )
    with scratch_scope():
        landing_dir = scratch_folder(spark, "landing")
        for chunk_index, (start, end) in enumerate(
            _split_date_range(compute_date_range(dated_files, "day"), num_chunks)
        ):
            is_in_chunk = F.coalesce(
                (F.col("day") >= start) & (F.col("day") < end), F.lit(chunk_index == 0)
            )
            extract_archive(dated_files.filter(is_in_chunk), landing_dir)
            job.start(
                stream_landing(spark, f"{landing_dir}/{DEPOT_FILE_GLOB}")
            ).awaitTermination()


def _split_date_range(
    date_range: DateRange, num_chunks: int
) -> list[tuple[Column, Column]]:
    """Split a date range into `num_chunks` half-open `[start, end)` intervals."""
    num_days = F.datediff(date_range.last, date_range.first) + 1
    boundaries = [
        F.date_add(date_range.first, F.ceil(num_days * i / num_chunks).cast("int"))
        for i in range(num_chunks + 1)
    ]
    return list(pairwise(boundaries))
