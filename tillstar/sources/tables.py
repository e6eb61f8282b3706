"""Helpers for reading and writing tables."""

import math
from collections.abc import Mapping, Sequence
from enum import StrEnum

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstar.schemas import FEED_SCHEMAS

# Use RFC 4180 quoting so that backslashes are literal and other tools can read the files.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}

# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
ROWS_PER_FILE = 1_000_000

# Spark's placeholder for null or empty values in partition directory names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Format(StrEnum):
    """Supported file formats for stored tables."""

    CSV = "csv"
    PARQUET = "parquet"


# By default, CSV is uncompressed and Parquet uses Snappy, which does not shrink random IDs or hex keys.
COMPRESSION_OPTIONS = {
    Format.CSV: {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
    Format.PARQUET: {"compression": "zstd"},
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, using its declared schema if it has one."""
    reader = (
        spark.read.schema(FEED_SCHEMAS[name]) if name in FEED_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def table_writer(
    rows: DataFrame, file_format: Format = Format.CSV, compact: bool = False
) -> DataFrameWriter:
    """Return a writer in overwrite mode. CSV output preserves leading and trailing whitespace.

    `compact` enables stronger compression, which uses more CPU and roughly halves the size. Reads need no changes.
    """
    writer = rows.write.mode("overwrite").format(file_format)
    if file_format == Format.CSV:
        writer = writer.options(
            **CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=ROWS_PER_FILE,
        )
    return writer.options(**COMPRESSION_OPTIONS[file_format]) if compact else writer


def partition_writer(
    rows: DataFrame,
    folders: Sequence[str],
    file_format: Format = Format.CSV,
    compact: bool = False,
) -> DataFrameWriter:
    """Return a writer that partitions by the `folders` columns and overwrites only partitions present in the data."""
    return (
        table_writer(rows, file_format, compact)
        .partitionBy(*folders)
        .option("partitionOverwriteMode", "dynamic")
    )


def rebalance(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Shuffle rows so that small output partitions get one file and large ones are written by multiple tasks."""
    return rows.hint("rebalance", *folders)


def is_clustered(rows: DataFrame, folders: Sequence[str]) -> bool:
    """Check that an unshuffled write has enough parallelism and few files per partition. Reads only those columns."""
    files_df = rows.select(
        F.spark_partition_id().alias("task"), F.xxhash64(*folders).alias("folder")
    ).distinct()
    file_count, task_count, partition_count = files_df.agg(
        F.count("*"), *map(F.count_distinct, files_df.columns)
    ).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return 2 * task_count > cores and file_count <= 2 * (task_count + partition_count)


def coalesce_small_partitions(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce partitions without a shuffle so that many small input files do not produce many small output files."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, math.ceil(row_count / ROWS_PER_FILE)))


def write_table(
    rows: DataFrame, path: str, file_format: Format = Format.CSV, compact: bool = False
) -> int:
    """Overwrite the table at `path` and return its row count, observed during the write."""
    observation = Observation()
    table_writer(
        rows.observe(observation, F.count("*").alias("rows")), file_format, compact
    ).save(path)
    return observation.get["rows"]


def read_table(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None,
    file_format: Format = Format.CSV,
    **options: str | bool,
) -> DataFrame:
    """Read a stored table with the given schema, which is optional for Parquet. Empty CSV strings are read as null."""
    reader = spark.read.format(file_format)
    if file_format == Format.CSV:
        reader = reader.options(**CSV_OPTIONS, multiLine=True)
    return reader.options(**options).load(path, schema=schema)


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, never skips files because of their age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, str | int]]
) -> DataFrame:
    """Create a small DataFrame from string and integer literals, such as a job's summary counts."""

    def to_literal(name: str, value: str | int):
        return (
            F.lit(value)
            .cast("bigint" if isinstance(value, int) else "string")
            .alias(name)
        )

    structs = [
        F.struct([to_literal(name, value) for name, value in row.items()])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(structs)))


def create_string_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column, single-partition DataFrame from strings such as file or directory names."""
    return spark.createDataFrame(
        pa.table({column: pa.array(values, pa.string())})
    ).coalesce(1)
