"""Data quality job: validate landing files and route their rows to staging or quarantine."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.schemas import RAW_ORDER_SCHEMA, QUARANTINE_SCHEMA
from tillstar.session import SMALL_FILE_SETTINGS, run_concurrently, default_settings
from tillstar.sources.landing import scan_landing
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.tables import (
    Format,
    coalesce_small_partitions,
    read_table,
    table_writer,
)

PREVIEW_ROWS = 5


def run_quality_gate(
    spark: SparkSession,
    landing_pattern: str,
    staging_path: str,
    quarantine_path: str,
    *,
    gate: Gate = DEFAULT_GATE,
    file_format: Format = Format.CSV,
    replace_empty: bool = False,
    allow_empty: bool = False,
    preview: bool = True,
) -> dict[str, int]:
    """Validate the files matching a pattern, overwrite staging and quarantine, and return the nine summary counts.

    An output with no rows is skipped and keeps its previous contents, unless `replace_empty` is set. Empty input is
    more often a wrong pattern than a day without orders, so it raises an error unless `allow_empty` is set. `preview`
    prints the schema and a few sample rows to the job log.

    The files are parsed once and materialized as a columnar scratch table. This keeps the counts, staging and
    quarantine consistent even if an executor is lost after a file has been redelivered.
    """
    with default_settings(spark, SMALL_FILE_SETTINGS), scratch_scope():
        raw_df = materialize(scan_landing(spark, landing_pattern))
        counts = gate.summary(raw_df).first().asDict()
        if not counts["total"] and not allow_empty:
            raise FileNotFoundError(f"no file with orders matches {landing_pattern}")
        if preview:
            raw_df.printSchema()
            raw_df.show(PREVIEW_ROWS, truncate=False)
        outputs = [
            (gate.staging_rows(raw_df), counts["passed"], staging_path),
            (gate.quarantine_rows(raw_df), counts["failed"], quarantine_path),
        ]
        writes = [
            partial(
                table_writer(
                    coalesce_small_partitions(df, row_count), file_format
                ).save,
                path,
            )
            for df, row_count, path in outputs
            if row_count or replace_empty
        ]
        run_concurrently(spark, writes)
    return counts


def write_unless_empty(
    df: DataFrame, path: str, file_format: Format = Format.CSV
) -> bool:
    """Overwrite `path` with `df` unless it is empty. Return whether anything was written."""
    # Unlike `isEmpty`, `take(1)` does not launch a task for every partition.
    if not df.take(1):
        return False
    table_writer(df, file_format).save(path)
    return True


def read_staging(
    spark: SparkSession, path: str, file_format: Format = Format.CSV
) -> DataFrame:
    """Read all staged orders as strings, including subdirectories written by later loads and repairs."""
    return read_table(
        spark, path, RAW_ORDER_SCHEMA, file_format, recursiveFileLookup=True
    )


def read_quarantine(
    spark: SparkSession, path: str, file_format: Format = Format.CSV
) -> DataFrame:
    """Read all quarantined orders as strings, with their `source_file`."""
    return read_table(
        spark, path, QUARANTINE_SCHEMA, file_format, recursiveFileLookup=True
    )
