"""Streaming join of corrections to the orders they apply to."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import is_missing
from tillstar.operators.joins import LookupTable
from tillstar.operators.keyed import replicate_rows
from tillstar.session import run_concurrently
from tillstar.sources.batch_store import Batch
from tillstar.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tillstar.sources.tables import create_literal_df
from tillstar.streaming.job import StreamJob
from tillstar.streaming.memory import MIN_DAY_SENTINEL, DailyStateStore, or_before_all

log = logging.getLogger(__name__)

_CORRECTION_COLUMNS = ("correction_id", "change_type", "order_id", "sent_date")
_ORDER_MATCH_COLUMNS = ("order_id", "landing_date", "landed_quantity", "copies")


class CorrectionMatchStream(StreamJob):
    """Joins each correction to the rows with its order id that landed within a window around its sent date.

    Orders must arrive in `landing_date` order and corrections in `sent_at` order, but either stream may run ahead.
    A match is emitted as soon as both sides have arrived. An unmatched correction is emitted with nulls once the order
    watermark passes its window, or by `finish`.

    Orders are written to state once, re-read only for the dates that new corrections need, and evicted once the
    correction watermark passes them. A native stream-stream join would skew all rows of a placeholder id into one
    task, and could not flush the remaining unmatched corrections when the streams end.
    """

    def __init__(
        self, spark: SparkSession, root: str, days_before: int = 14, days_after: int = 3
    ):
        super().__init__(spark, root)
        self._days_before = days_before
        self._days_after = days_after

    def transform(self, raw_orders: DataFrame, corrections: DataFrame) -> DataFrame:
        orders = raw_orders.filter(~is_missing(F.col("order_id"))).select(
            "order_id", "landing_date", F.col("quantity").alias("landed_quantity")
        )
        dated_corrections = corrections.withColumn(
            "sent_date", F.col("sent_at").cast("date")
        ).select(*_CORRECTION_COLUMNS)
        return dated_corrections.unionByName(orders, allowMissingColumns=True)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        sent_day = F.unix_date("sent_date")
        rows_with_counts = batch_df.groupBy(batch_df.columns).agg(
            F.count("*").alias("copies")
        )
        incoming_rows, sent_day_range = materialize_with_metrics(
            rows_with_counts, F.min(sent_day), F.max(sent_day)
        )
        min_sent_day, max_sent_day = map(or_before_all, sent_day_range)
        order_state = DailyStateStore(
            batch,
            "orders",
            incoming_rows.dropna(subset="landing_date").select(*_ORDER_MATCH_COLUMNS),
        )

        new_corrections = incoming_rows.dropna(subset="sent_date").select(
            *_CORRECTION_COLUMNS, F.lit(False).alias("answered")
        )
        pending_corrections = new_corrections.limit(0)
        correction_watermark = MIN_DAY_SENTINEL
        order_watermark = MIN_DAY_SENTINEL
        if batch.previous:
            pending_corrections = batch.previous.read("waiting")
            correction_watermark, order_watermark = batch.previous.read(
                "progress"
            ).first()
        if (
            MIN_DAY_SENTINEL < min_sent_day < correction_watermark
            or MIN_DAY_SENTINEL < order_state.first_day < order_watermark
        ):
            log.warning(
                "batch %d is out of date order; its rows meet only what is still remembered",
                batch.number,
            )
        new_corrections = new_corrections.join(
            pending_corrections, "correction_id", "anti"
        )
        open_corrections = materialize(pending_corrections.union(new_corrections))
        candidate_orders = order_state.earlier(
            min_sent_day - self._days_before, max_sent_day + self._days_after
        )
        matches = materialize(
            self._pairs(new_corrections, candidate_orders).union(
                self._pairs(open_corrections, order_state.new)
            )
        )

        new_watermarks = {
            "sent": max(correction_watermark, max_sent_day),
            "landed": max(order_watermark, order_state.last_day),
        }
        is_expired = sent_day + self._days_after < new_watermarks["landed"]
        matched_ids = matches.select(
            "correction_id", F.lit(True).alias("matched")
        ).distinct()
        flagged_corrections = open_corrections.join(
            matched_ids, "correction_id", "left"
        )
        is_emitted = F.coalesce("matched", "answered")
        state_tables = {
            # Retain corrections from the latest sent date even if expired, since duplicates can still arrive.
            "waiting": flagged_corrections.filter(
                ~is_expired | (sent_day == new_watermarks["sent"])
            ).select(*_CORRECTION_COLUMNS, (is_emitted | is_expired).alias("answered")),
            "progress": create_literal_df(self._spark, [new_watermarks]),
        }
        results = replicate_rows(matches, "copies").union(
            _as_unmatched_corrections(
                flagged_corrections.filter(is_expired & ~is_emitted)
            )
        )
        write_tasks = [partial(batch.replace, *table) for table in state_tables.items()]
        eviction_task = partial(
            order_state.forget_before, correction_watermark - self._days_before
        )
        run_concurrently(
            self._spark,
            [partial(batch.append, "matches", results), *write_tasks, eviction_task],
        )

    def finish(self) -> None:
        """Flush the remaining unmatched corrections. Call this after both streams have ended and the job has stopped."""
        if self._store.is_empty or self.waiting().filter(~F.col("answered")).isEmpty():
            return
        pending_corrections = self.waiting()
        with scratch_scope(), self._store.new_batch(
            f"finish-{self._store.finished_batches}"
        ) as batch:
            batch.append(
                "matches",
                _as_unmatched_corrections(
                    pending_corrections.filter(~F.col("answered"))
                ),
            )
            batch.replace(
                "waiting", pending_corrections.withColumn("answered", F.lit(True))
            )
            for table in ("progress", "orders_days"):
                batch.replace(table, batch.previous.read(table))

    def waiting(self) -> DataFrame:
        """Return the corrections still held in state. `answered` marks those already emitted at least once."""
        return self._store.latest.read("waiting")

    def remembered_orders(self) -> DataFrame:
        """Return the orders still held in state, with duplicates collapsed into one row and counted in `copies`."""
        return self._store.latest.read_appended("orders").drop("batch_no")

    def read(self) -> DataFrame:
        """Return the output so far: one row per correction-order match, and one with nulls per unmatched correction."""
        return self._store.latest.read_appended("matches").drop("batch_no")

    def _pairs(self, corrections: DataFrame, orders: DataFrame) -> DataFrame:
        order_lookup = LookupTable(
            orders.join(corrections.select("order_id").distinct(), "order_id", "semi"),
            ["order_id"],
        )
        is_within_window = F.datediff("landing_date", "sent_date").between(
            -self._days_before, self._days_after
        )
        joined = order_lookup.add_to(
            corrections.select(*_CORRECTION_COLUMNS),
            is_within_window,
            spread_by="correction_id",
        )
        return joined.dropna(subset="copies")


def _as_unmatched_corrections(corrections: DataFrame) -> DataFrame:
    null_order_columns = {
        "landing_date": F.lit(None).cast("date"),
        "landed_quantity": F.lit(None).cast("string"),
    }
    return corrections.select(*_CORRECTION_COLUMNS).withColumns(null_order_columns)
