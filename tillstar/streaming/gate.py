"""Streaming jobs for the quality gate and order deduplication."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.joins import LookupTable
from tillstar.operators.rules import rule_count_aggregates
from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.schemas import ORDER_COLUMNS, RAW_ORDER_SCHEMA, QUARANTINE_SCHEMA
from tillstar.session import run_concurrently
from tillstar.sources.batch_store import Batch
from tillstar.sources.scratch import cached, materialize_with_metrics
from tillstar.sources.tables import (
    create_empty_df,
    coalesce_small_partitions,
    create_literal_df,
)
from tillstar.streaming.job import StreamJob
from tillstar.streaming.memory import MIN_DAY_SENTINEL, DailyStateStore

log = logging.getLogger(__name__)


class QualityGateStream(StreamJob):
    """Routes rows from a stream of landing files (see `stream_landing`) to staging or quarantine as they arrive."""

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        return raw_orders

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            counts = batch_df.agg(
                *[
                    count.alias(name)
                    for name, count in rule_count_aggregates(self._gate.rules).items()
                ]
            ).first()
            tables = {
                "staging": coalesce_small_partitions(
                    self._gate.staging_rows(batch_df), counts["passed"]
                ),
                "quarantine": coalesce_small_partitions(
                    self._gate.quarantine_rows(batch_df), counts["failed"]
                ),
                "counts": create_literal_df(self._spark, [counts.asDict()]),
            }
            run_concurrently(
                self._spark, [partial(batch.append, *table) for table in tables.items()]
            )

    def staging(self) -> DataFrame:
        """Return all rows that passed the quality gate."""
        return self._read("staging", RAW_ORDER_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return all rows that failed the quality gate, with their `source_file`."""
        return self._read("quarantine", QUARANTINE_SCHEMA)

    def counts(self) -> DataFrame:
        """Return the passed, failed and per-rule violation counts for each `batch_no`."""
        return self._store.latest.read_appended("counts")

    def _read(self, table: str, schema: StructType) -> DataFrame:
        if self._store.is_empty:
            return create_empty_df(self._spark, schema)
        return self._store.latest.read_appended(table).drop("batch_no")


class DedupeStream(StreamJob):
    """Applies the quality gate to raw orders arriving in `landing_date` order and drops duplicates.

    An order is dropped if an exact duplicate landed earlier that day or within the last `retention_days` days. Each
    dropped duplicate resets the retention period, which `dropDuplicatesWithinWatermark` would not do.

    State holds a SHA-256 of each order's content and its latest landing date per batch. Rows behind the watermark (the
    latest landing date of previous batches) can no longer be deduplicated; they go to the `late` table with a warning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        retention_days: int = 7,
        gate: Gate = DEFAULT_GATE,
    ):
        super().__init__(spark, root, gate)
        self._memory_days = retention_days

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        return self._gate.staging_rows(raw_orders, ["landing_date"])

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        (watermark,) = (
            batch.previous.read("progress").first()
            if batch.previous
            else (MIN_DAY_SENTINEL,)
        )
        is_late = ~(F.unix_date("landing_date") >= watermark).eqNullSafe(True)
        if late_count := batch.append("late", batch_df.filter(is_late)).count():
            log.warning(
                "%d rows landed out of order or without a date and were set aside",
                late_count,
            )

        # Partial aggregation collapses duplicates before the shuffle, leaving only each order's distinct landing dates.
        grouped_orders = batch_df.filter(~is_late).groupBy(*ORDER_COLUMNS)
        digest = F.unhex(F.sha2(F.to_json(F.array(*ORDER_COLUMNS)), 256)).alias(
            "digest"
        )
        orders, (first_day,) = materialize_with_metrics(
            grouped_orders.agg(
                digest, F.sort_array(F.collect_set("landing_date")).alias("days")
            ),
            F.coalesce(F.min(F.unix_date(F.array_min("days"))), F.lit(watermark)),
        )
        state = DailyStateStore(
            batch,
            "memory",
            orders.select("digest", F.array_max("days").alias("landing_date")),
        )
        previously_seen = state.earlier(first_day - self._memory_days, watermark).join(
            state.new, "digest", "semi"
        )
        last_seen_lookup = LookupTable(
            previously_seen.groupBy("digest").agg(
                F.max("landing_date").alias("last_seen")
            ),
            ["digest"],
        )

        def is_new_occurrence(landing_date: Column, index: Column) -> Column:
            previous_date = F.coalesce(F.get("days", index - 1), "last_seen")
            return previous_date.isNull() | (
                F.datediff(landing_date, previous_date) > self._memory_days
            )

        new_landing_dates = F.explode(F.filter("days", is_new_occurrence)).alias(
            "landing_date"
        )
        batch.append(
            "orders",
            last_seen_lookup.add_to(orders).select(*ORDER_COLUMNS, new_landing_dates),
        )
        batch.replace(
            "progress",
            create_literal_df(
                self._spark, [{"landed": max(watermark, state.last_day)}]
            ),
        )
        state.forget_before(first_day - self._memory_days)

    def read(self) -> DataFrame:
        """Return the deduplicated orders so far, as staged string columns with their `landing_date`."""
        return self._store.latest.read_appended("orders").drop("batch_no")

    def late_rows(self) -> DataFrame:
        """Return the rows that arrived late or without a landing date, with their `batch_no`."""
        return self._store.latest.read_appended("late")

    def memory(self) -> DataFrame:
        """Return the deduplication state: each `digest` and `landing_date`, with the `batch_no` that recorded it."""
        return self._store.latest.read_appended("memory")
