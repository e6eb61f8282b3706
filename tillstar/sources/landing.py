"""The landing zone: order CSV files with one `date=<day>/channel=<channel>` partition per delivery."""

import re
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillstar.functions.lines import unquote_field, is_non_blank, split_fields
from tillstar.functions.text import empty_as_null
from tillstar.schemas import PARTITION_COLUMNS, ORDER_COLUMNS, RAW_ORDER_SCHEMA
from tillstar.session import set_defaults
from tillstar.sources import filesystem
from tillstar.sources.tables import (
    CSV_OPTIONS,
    NULL_PARTITION_VALUE,
    is_clustered,
    partition_writer,
    rebalance,
    create_stream_reader,
)

# Globs for partition directories under a landing root, and for order files under a root with one directory per depot.
PARTITION_GLOB = "date=*/channel=*"
DEPOT_FILE_GLOB = "*/date=*/channel=*/orders.csv"

_MIN_LISTING_TASKS = 16
_GLOB_ROOT_PATTERN = re.compile(r"([^*?\[{]*/)?(.*)")
_GLOB_TOKEN_PATTERN = re.compile(r"\\.|\[[^\]]+\]|\{[^{}]*\}|.", re.DOTALL)


def _glob_to_regex(pattern: str) -> str:
    """Convert a glob pattern to a regular expression. Supports `*`, `?`, `[a-z]` and `{a,b}`."""

    def translate_token(token: str) -> str:
        if len(token) > 1 and token[0] == "[":
            return re.sub(r"\A\[!", "[^", token)
        if len(token) > 1 and token[0] == "{":
            return f"(?:{'|'.join(map(_glob_to_regex, token[1:-1].split(',')))})"
        return {"*": "[^/]*", "?": "[^/]"}.get(token, re.escape(token[-1]))

    return "".join(map(translate_token, _GLOB_TOKEN_PATTERN.findall(pattern)))


def is_order_file(path: Column, pattern: str = DEPOT_FILE_GLOB) -> Column:
    """Test a root-relative path against a glob. Globs not ending in `.csv` also match directory contents."""
    return path.rlike(
        rf"\A{_glob_to_regex(pattern)}"
        + (r"\z" if pattern.endswith(".csv") else r"(?:/|\z)")
    )


def split_glob(pattern: str) -> tuple[str, str]:
    """Split a glob into the landing root (the directory above the first wildcard) and the glob relative to it."""
    root, relative_glob = _GLOB_ROOT_PATTERN.fullmatch(pattern).groups("./")
    return root, relative_glob or "*"


def delivery_file_path(landing_date: Column, landing_channel: Column) -> Column:
    """Build the order file path for a date and channel, relative to the landing root."""
    return F.concat(
        F.lit("date="),
        landing_date.cast("string"),
        F.lit("/channel="),
        landing_channel,
        F.lit("/orders.csv"),
    )


def folder_date(path: Column) -> Column:
    """Extract the raw `date=` partition value from a landing file path."""
    return _extract_partition_value(path, "date", 3)


def folder_channel(path: Column) -> Column:
    """Extract the raw `channel=` partition value from a landing file path."""
    return _extract_partition_value(path, "channel", 2)


def _extract_partition_value(
    path: Column, partition_key: str, position_from_end: int
) -> Column:
    segment = F.substring_index(
        F.substring_index(path, "/", -position_from_end), "/", 1
    )
    return F.substr(segment, F.lit(len(partition_key) + 2))


def _unescape(text: Column) -> Column:
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)


def _relative_source_path(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path relative to `root`."""
    prefix = filesystem.qualify_path(spark, root).rstrip("/") + "/"
    return F.substr(_unescape(F.col("_metadata.file_path")), F.lit(len(prefix) + 1))


def _build_escaped_paths(root: str, names: Sequence[str]) -> list[str]:
    return [filesystem.escape_glob(f"{root.rstrip('/')}/{name}") for name in names]


def _list_matching_names(
    spark: SparkSession, directory: str, pattern: str
) -> list[str]:
    """List the directory entries that match a glob. Avoids Hadoop globbing, which fails on names with a colon."""
    return [
        name
        for name in filesystem.list_names(spark, directory)
        if re.fullmatch(_glob_to_regex(pattern), name)
    ]


def _load_paths(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
) -> DataFrame:
    # By default, Spark launches one listing task per path, which takes longer than reading small files. The setting
    # must not be reset, because a stream keeps listing files with the session that defined it for as long as it runs.
    num_tasks = max(2 * spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    set_defaults(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )
    return reader.load(paths, recursiveFileLookup=True)


def _load_glob(spark: SparkSession, file_format: str, pattern: str) -> DataFrame:
    """Load files matching a glob and add `source_file`. The driver lists only the top level; tasks list the rest."""
    root, relative_glob = split_glob(pattern)
    paths = _build_escaped_paths(
        root, _list_matching_names(spark, root, relative_glob.split("/")[0])
    )
    df = _load_paths(spark, spark.read.format(file_format), paths).withColumn(
        "source_file", _relative_source_path(spark, root)
    )
    return df.filter(is_order_file(F.col("source_file"), relative_glob))


@cache
def _order_field_columns() -> tuple[Column, ...]:
    return tuple(
        unquote_field(F.get("fields", index)).alias(name)
        for index, name in enumerate(ORDER_COLUMNS)
    )


def _parse_order_lines(lines_df: DataFrame) -> DataFrame:
    """Parse text source rows into one order per line, skipping blank lines and each file's header.

    Spark's CSV reader is avoided because it also skips lines of tabs or control characters, and fails on lines with
    too many fields. No built-in function identifies a file's first line, so each task detects it while scanning.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_file = ""
        for batch in filter(len, batches):
            files = pc.if_else(batch["in_first_piece"], batch["source_file"], "")
            previous_files = pa.concat_arrays(
                [pa.array([last_file], files.type), files[:-1]]
            )
            yield batch.filter(
                pc.invert(
                    pc.and_(
                        batch["in_first_piece"], pc.not_equal(files, previous_files)
                    )
                )
            )
            last_file = files[-1].as_py()

    in_first_split = (F.col("_metadata.file_block_start") == 0).alias("in_first_piece")
    non_blank_df = lines_df.filter(is_non_blank(F.col("value"))).select(
        "value", "source_file", in_first_split
    )
    # Wrap the split in a generator so it is evaluated once, rather than once per rule in downstream filters.
    fields = F.explode(F.array(split_fields(F.col("value")))).alias("fields")
    fields_df = non_blank_df.mapInArrow(drop_headers, non_blank_df.schema).select(
        fields, "source_file"
    )
    return fields_df.select(*_order_field_columns(), "source_file")


def scan_landing(spark: SparkSession, pattern: str) -> DataFrame:
    """Read orders as strings from all files matching a glob, with `source_file` relative to the landing root.

    These files are untrusted, so each line is parsed as one row and an unbalanced quote cannot consume later lines.
    Empty and space-only lines are skipped. The first remaining line of each file is always treated as the header.
    Fields map by position: missing fields are null and extra fields are dropped. `channel` comes from the row, not
    the partition path. Large files are read in splits. The result is empty if no files match.
    """
    return _parse_order_lines(_load_glob(spark, "text", pattern))


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `source_file` of every non-empty file matching a glob, without opening any files."""
    return (
        _load_glob(spark, "binaryFile", pattern)
        .filter(F.col("length") > 0)
        .select("source_file")
    )


def scan_files(spark: SparkSession, root: str, files: Sequence[str]) -> DataFrame:
    """Like `scan_landing`, but read only the given files under `root`."""
    lines_df = _load_paths(
        spark, spark.read.format("text"), _build_escaped_paths(root, files)
    )
    return _parse_order_lines(
        lines_df.withColumn("source_file", _relative_source_path(spark, root))
    )


def with_partition_values(orders_df: DataFrame) -> DataFrame:
    """Add the raw partition values from `source_file` as `folder_date` and `folder_channel` columns."""
    path = F.col("source_file")
    return orders_df.withColumns(
        {"folder_date": folder_date(path), "folder_channel": folder_channel(path)}
    )


def stream_landing(
    spark: SparkSession, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like `scan_landing`, but stream files as they arrive."""
    root, relative_glob = split_glob(pattern)
    reader = create_stream_reader(spark, files_per_batch).format("text")
    if relative_glob.endswith(".csv"):
        reader = reader.option("pathGlobFilter", relative_glob.split("/")[-1])
    # Spark's listing skips names starting with `_` or `.`, so add such top-level directories explicitly on each start.
    hidden_dirs = [
        name
        for name in _list_matching_names(spark, root, relative_glob.split("/")[0])
        if name.startswith(("_", "."))
    ]
    glob_alternatives = ",".join(
        path.replace(",", r"\,")
        for path in _build_escaped_paths(".", ["", *hidden_dirs])
    )
    lines_df = _load_paths(
        spark, reader, f"{root}{{{glob_alternatives}}}" if hidden_dirs else root
    )
    with_source_df = lines_df.withColumn(
        "source_file", _relative_source_path(spark, root)
    )
    return _parse_order_lines(
        with_source_df.filter(is_order_file(F.col("source_file"), relative_glob))
    )


def write_landing(raw_orders_df: DataFrame, root: str) -> None:
    """Write orders partitioned by `landing_date` and `landing_channel`, using dynamic partition overwrite.

    The input is usually already clustered by these columns, and is shuffled only if it is not.
    """
    if not is_clustered(raw_orders_df, PARTITION_COLUMNS):
        raw_orders_df = rebalance(raw_orders_df, PARTITION_COLUMNS)
    # `channel` is both a partition column and a data column, which would collide in one DataFrame. The data column
    # gets an empty name, and the writer's `emptyValue` fills in its header. Empty data values are converted to null.
    fields = [
        empty_as_null(F.col(name)).alias("" if name == "channel" else name)
        for name in ORDER_COLUMNS
    ]
    df = raw_orders_df.select(
        *fields,
        F.col("landing_date").alias("date"),
        F.col("landing_channel").alias("channel"),
    )
    partition_writer(df, ["date", "channel"]).option("emptyValue", "channel").save(root)


def list_partitions(spark: SparkSession, root: str) -> list[str]:
    """List the partition directories under a landing root, as `date=<day>/channel=<channel>`."""
    date_glob, channel_glob = PARTITION_GLOB.split("/")
    channels_by_date = {
        date_dir: _list_matching_names(spark, f"{root}/{date_dir}", channel_glob)
        for date_dir in _list_matching_names(spark, root, date_glob)
    }
    return [
        f"{date_dir}/{channel_dir}"
        for date_dir, channel_dirs in channels_by_date.items()
        for channel_dir in channel_dirs
    ]


def parse_partition_columns(path: Column) -> dict[str, Column]:
    """Parse `landing_date` and `landing_channel` from the path of a file written by `write_landing`."""
    channel = _unescape(folder_channel(path))
    return {
        "landing_date": folder_date(path).try_cast("date"),
        "landing_channel": F.when(channel == NULL_PARTITION_VALUE, "").otherwise(
            channel
        ),
    }


def read_landing(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read order CSV files from the given partitions (default: all), adding partition columns and `source_file`.

    Lines are parsed as in `scan_landing`. With `multi_line`, quoted values may span lines instead. This round-trips
    the output of `write_landing` exactly, but is unsafe for untrusted files.
    """
    paths = (
        [filesystem.escape_glob(root)]
        if folders is None
        else _build_escaped_paths(root, folders)
    )
    reader = spark.read.option("pathGlobFilter", "*.csv")
    source_path = _relative_source_path(spark, root)
    if multi_line:
        reader = (
            reader.format("csv")
            .schema(RAW_ORDER_SCHEMA)
            .options(**CSV_OPTIONS, multiLine=True)
        )
        df = _load_paths(spark, reader, paths).withColumn("source_file", source_path)
    else:
        df = _parse_order_lines(
            _load_paths(spark, reader.format("text"), paths).withColumn(
                "source_file", source_path
            )
        )
    return df.withColumns(parse_partition_columns(F.col("source_file")))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read every non-hidden file under `root` as rows of `file_path` (relative to `root`), `position` and `line`.

    Large files are read in splits. `position` orders the lines in a file's first split and is null in later splits.
    """
    in_first_split = F.col("_metadata.file_block_start") == 0
    return spark.read.text(root, recursiveFileLookup=True).select(
        _relative_source_path(spark, root).alias("file_path"),
        F.when(in_first_split, F.monotonically_increasing_id()).alias("position"),
        F.col("value").alias("line"),
    )
