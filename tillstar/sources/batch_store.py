"""Incrementally maintained Parquet tables with exactly-once batch commits."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.sources.ledger import MarkerLedger
from tillstar.sources.tables import create_empty_df

# Snapshot tables rotate through this many directories: the one being written, the current one and the previous
# one, which a slow reader may still be using.
RETAINED_SNAPSHOTS = 3

# Compaction interval for append tables, in batches. Must not be a multiple of RETAINED_SNAPSHOTS, or compaction
# would overwrite the snapshot it reads from.
CONDENSE_EVERY = 32


@dataclass(frozen=True)
class Batch:
    """A view of a store's tables as of one batch. Batch numbers start at 1.

    `schemas` caches the schemas of tables written by this process, so reads avoid a schema inference job.
    """

    spark: SparkSession
    root: str
    number: int
    schemas: dict[str, StructType]

    @property
    def previous(self) -> "Batch | None":
        """The previous batch, or None if this is the first."""
        return self._as_of(self.number - 1) if self.number > 1 else None

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a full snapshot of a table and return it, read back from storage."""
        return self._write(table, rows, self._copy(table))

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Write this batch's partition of a table and return it, read back from storage."""
        return self._write(table, rows, self._addition(table))

    def read(self, table: str) -> DataFrame:
        """Read this batch's snapshot of a table that is replaced in every batch."""
        return self._read(table, self._copy(table))

    def read_appended(self, table: str) -> DataFrame:
        """Read all rows appended to a table up to and including this batch, with their `batch_no`."""
        return self._read(table, f"{self.root}/{table}").filter(
            F.col("batch_no") <= self.number
        )

    def read_additions(self, table: str, batch_numbers: Iterable[int]) -> DataFrame:
        """Like `read_appended`, but read only the given batches, without listing other partitions."""
        partition_paths = [
            self._as_of(batch_number)._addition(table) for batch_number in batch_numbers
        ]
        return self._read(table, partition_paths, basePath=f"{self.root}/{table}")

    def empty_addition(self, table: str, batch_number: int) -> None:
        """Truncate an earlier batch's partition. This batch must already have appended to the table."""
        self._as_of(batch_number).append(
            table, create_empty_df(self.spark, self.schemas[table])
        )

    def condense(self, table: str, reduce_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Periodically compact all appended rows with `reduce_fn`. Call this in every batch, after `append`."""
        if self.number % CONDENSE_EVERY == 0:
            self.replace(f"{table}_condensed", reduce_fn(self.read_condensed(table)))

    def read_condensed(self, table: str) -> DataFrame:
        """Like `read_appended`, but use the compacted snapshot for older batches to limit the partitions read."""
        compacted_batch = self._as_of(
            (self.number - 1) // CONDENSE_EVERY * CONDENSE_EVERY
        )
        recent_df = self.read_additions(
            table, range(compacted_batch.number + 1, self.number + 1)
        )
        return (
            recent_df.unionByName(
                compacted_batch.read(f"{table}_condensed"), allowMissingColumns=True
            )
            if compacted_batch.number
            else recent_df
        )

    def _as_of(self, batch_number: int) -> "Batch":
        return Batch(self.spark, self.root, batch_number, self.schemas)

    def _addition(self, table: str) -> str:
        return f"{self.root}/{table}/batch_no={self.number}"

    def _copy(self, table: str) -> str:
        return f"{self.root}/{table}/copy-{self.number % RETAINED_SNAPSHOTS}"

    def _write(self, table: str, rows: DataFrame, path: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(path)
        self.schemas[table] = rows.schema
        return self._read(table, path)

    def _read(self, table: str, paths: str | list[str], **options: str) -> DataFrame:
        return self.spark.read.load(
            paths, "parquet", self.schemas.get(table), **options
        )


class BatchStore:
    """A set of tables under one root that are committed together atomically.

    A batch writes alongside the current data and is committed by a single marker file. If it is interrupted,
    readers still see the previous batch, and the retry overwrites the uncommitted files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._ledger = MarkerLedger(spark, f"{root}/_batches")
        self._schemas: dict[str, StructType] = {}

    def __contains__(self, batch_id: str) -> bool:
        return batch_id in self._ledger

    @property
    def finished_batches(self) -> int:
        """The number of committed batches."""
        return len(self._ledger)

    @property
    def is_empty(self) -> bool:
        """Whether the store has no committed batches."""
        return self.finished_batches == 0

    @property
    def latest(self) -> Batch:
        """The most recently committed batch."""
        batch_count = self.finished_batches
        if not batch_count:
            raise LookupError(f"no batch has been stored in {self._root} yet")
        return Batch(self._spark, self._root, batch_count, self._schemas)

    @contextmanager
    def new_batch(self, batch_id: str) -> Iterator[Batch]:
        """Yield the next batch for writing, and commit it only if the block exits without an error."""
        yield Batch(self._spark, self._root, self.finished_batches + 1, self._schemas)
        self._ledger.record(batch_id)
