"""SCD Type 1 tables, where an upsert overwrites the previous values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.customers.profiles import (
    CHANGE_ORDER_COLUMNS,
    PROFILE_COLUMNS,
    is_valid_update,
)
from tillstar.functions.text import parse_int, trimmed
from tillstar.operators.keyed import (
    first_per_key,
    last_per_key,
    nulls_last,
    upsert_latest,
)
from tillstar.operators.rules import violates_any_rule
from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.schemas import FEED_SCHEMAS
from tillstar.session import run_concurrently
from tillstar.sources.batch_store import Batch, BatchStore
from tillstar.sources.tables import create_empty_df
from tillstar.star.orders import TYPED_COLUMNS, parse_orders


def _is_delete() -> Column:
    return F.col("change_type") == "delete"


class StoredOrders:
    """Orders table with one row per order id, maintained from a change feed of upserts and deletes.

    The latest message for each corrected order is stored alongside the orders. A new message applies only if it is
    more recent, so the result does not depend on arrival order or batch boundaries.

    To avoid rewriting the whole table for a small batch, changes are merged on read until the number of pending
    changes reaches `rewrite_share` of the order count.
    """

    _MESSAGE_ORDER = ("sent_at", "correction_id")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gate: Gate = DEFAULT_GATE,
        rewrite_share: float = 0.01,
    ):
        self._spark = spark
        self._table = BatchStore(spark, f"{root}/table")
        self._messages = BatchStore(spark, f"{root}/messages")
        self._gate = gate
        self._rewrite_share = rewrite_share

    def create(self, orders: DataFrame) -> None:
        """Initialize the table from typed orders with unique ids, unless it already exists."""
        self._rewrite(
            0,
            orders.select(
                *TYPED_COLUMNS, F.lit(None).cast("bigint").alias("correction_id")
            ),
        )

    def merge(self, batch_id: str, corrections: DataFrame) -> None:
        """Apply a batch of corrections idempotently. Quarantine those that lack an order id or fail validation."""
        if batch_id in self._messages:
            return
        base_orders = self._table.latest.read("orders")
        with self._messages.new_batch(batch_id) as batch:
            self._store_messages(batch, corrections)
        if self._pending().count() >= self._rewrite_share * base_orders.count():
            self._rewrite(batch.number, self.read())

    def read(self) -> DataFrame:
        """Return the current orders, each with the `correction_id` that last updated it, if any."""
        orders = self._table.latest.read("orders")
        pending = self._pending()
        if pending is None:
            return orders
        unchanged = orders.join(pending.select("order_id"), "order_id", "anti")
        return unchanged.unionByName(
            pending.filter(~_is_delete()).select(orders.columns)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined corrections."""
        return self._messages.latest.read_appended("quarantine")

    def _store_messages(self, batch: Batch, corrections: DataFrame) -> None:
        is_valid_upsert = (F.col("change_type") == "upsert") & ~violates_any_rule(
            self._gate.rules
        )
        is_valid = (
            trimmed(F.col("order_id")).isNotNull() & (_is_delete() | is_valid_upsert)
        ).eqNullSafe(True)
        valid = corrections.filter(is_valid).withColumn("batch_no", F.lit(batch.number))
        messages = parse_orders(valid, *self._MESSAGE_ORDER, "change_type", "batch_no")
        previous_messages = (
            batch.previous.read("winners") if batch.previous else messages.limit(0)
        )
        latest_messages = upsert_latest(
            previous_messages, messages, ["order_id"], self._MESSAGE_ORDER
        )
        invalid = corrections.filter(~is_valid)
        writes = [
            lambda: batch.replace("winners", latest_messages),
            lambda: batch.append("quarantine", invalid),
        ]
        run_concurrently(self._spark, writes)

    def _rewrite(self, batch_no: int, orders: DataFrame) -> None:
        if f"through-{batch_no}" not in self._table:
            with self._table.new_batch(f"through-{batch_no}") as batch:
                batch.replace("orders", orders)

    def _pending(self) -> DataFrame | None:
        """Return the latest messages from batches merged since the last rewrite, or None if there is no such batch."""
        last_merged = self._messages.finished_batches
        last_written = next(
            batch_no
            for batch_no in range(last_merged, -1, -1)
            if f"through-{batch_no}" in self._table
        )
        return (
            self._messages.latest.read("winners").filter(
                F.col("batch_no") > last_written
            )
            if last_written < last_merged
            else None
        )


class StoredProfiles:
    """Current profile of each customer, maintained from batches of changes that may arrive out of order.

    A deleted customer is kept as a tombstone so that an older, late-arriving change cannot restore the profile.
    Each batch writes only its own latest change per customer. These changes are merged on read and periodically
    compacted into the base table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._store = BatchStore(spark, root)

    def merge(self, batch_id: str, updates: DataFrame) -> None:
        """Apply a batch of profile changes idempotently. Quarantine invalid messages."""
        if batch_id in self._store:
            return
        changes = last_per_key(
            self._changes(updates), ["customer_id"], CHANGE_ORDER_COLUMNS
        )
        invalid = updates.filter(~is_valid_update())
        with self._store.new_batch(batch_id) as batch:
            writes = [
                lambda: batch.append("profiles", changes),
                lambda: batch.append("quarantine", invalid),
            ]
            run_concurrently(self._spark, writes)
            batch.condense("profiles", self._overlaid)

    def read(self) -> DataFrame:
        """Return the profiles of non-deleted customers, each with the `update_id` it came from."""
        return (
            self._last_changes()
            .filter(~F.col("deleted"))
            .select("customer_id", "update_id", *PROFILE_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages."""
        return self._store.latest.read_appended("quarantine")

    def _last_changes(self) -> DataFrame:
        if self._store.is_empty:
            return self._changes(
                create_empty_df(self._spark, FEED_SCHEMAS["customer_updates"])
            )
        return self._overlaid(self._store.latest.read_condensed("profiles"))

    @staticmethod
    def _overlaid(stored: DataFrame) -> DataFrame:
        is_incremental = F.zeroifnull("batch_no") > 1
        base, changes = (
            stored.filter(condition).drop("batch_no")
            for condition in (~is_incremental, is_incremental)
        )
        return upsert_latest(base, changes, ["customer_id"], CHANGE_ORDER_COLUMNS)

    @staticmethod
    def _changes(updates: DataFrame) -> DataFrame:
        valid = updates.filter(is_valid_update())
        return valid.select(
            "customer_id",
            *CHANGE_ORDER_COLUMNS,
            *PROFILE_COLUMNS,
            _is_delete().alias("deleted"),
        )


class StoredStores:
    """Store dimension whose placeholder attributes are overwritten as actual values arrive."""

    _ATTRIBUTES = ("store_name", "city", "region")

    def __init__(self, spark: SparkSession, root: str):
        self._store = BatchStore(spark, root)

    def create(self, dim_store: DataFrame) -> None:
        """Initialize the table from the stores seen in orders, unless it already exists."""
        if not self._store.is_empty:
            return
        source_flags = {"in_directory": F.lit(False), "has_orders": F.lit(True)}
        with self._store.new_batch("create") as batch:
            batch.replace(
                "stores",
                dim_store.select("store_id", *self._ATTRIBUTES).withColumns(
                    source_flags
                ),
            )

    def merge(self, batch_id: str, directory: DataFrame) -> None:
        """Upsert the latest directory entry for each store. Nulls in an entry also overwrite existing values."""
        if batch_id in self._store:
            return
        entries = directory.withColumn(
            "store_id", parse_int(F.col("store_id")).cast("bigint")
        )
        latest_first = [
            F.col("listed_on").isNull(),
            -F.unix_date("listed_on"),
            *nulls_last(self._ATTRIBUTES),
        ]
        latest_entries = first_per_key(
            entries.dropna(subset="store_id"), ["store_id"], latest_first
        )
        updates = latest_entries.select(
            "store_id", F.struct(*self._ATTRIBUTES).alias("entry")
        )
        joined = self.read().join(updates, "store_id", "full")
        attributes = F.coalesce("entry", F.struct(*self._ATTRIBUTES))
        merged = joined.select(
            "store_id",
            *[attributes[name].alias(name) for name in self._ATTRIBUTES],
            (F.col("entry").isNotNull() | F.col("in_directory")).alias("in_directory"),
            F.coalesce("has_orders", F.lit(False)).alias("has_orders"),
        )
        with self._store.new_batch(batch_id) as batch:
            batch.replace("stores", merged)

    def read(self) -> DataFrame:
        """Return all stores, each flagged as `in_directory`, `has_orders` or both."""
        return self._store.latest.read("stores")
