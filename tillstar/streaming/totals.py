"""Streaming aggregations over raw orders. No watermark is set, so late-arriving orders are always counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import exact_sum, to_money, to_money_or_zero
from tillstar.functions.tiers import LOYALTY_TIERS, TierThresholds
from tillstar.operators.filters import drop_null_rows
from tillstar.operators.keyed import last_per_key, upsert
from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.sources.batch_store import Batch
from tillstar.star.orders import get_accepted_orders
from tillstar.streaming.job import StreamJob


class DailySalesStream(StreamJob):
    """Maintains a table of sales totals per order date, store and channel by upserting each micro-batch."""

    output_mode = "update"

    _KEYS = ("order_date", "store_id", "channel")

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        orders = get_accepted_orders(raw_orders, "landing_date", gate=self._gate)
        return orders.groupBy(*self._KEYS).agg(
            F.count("*").alias("order_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
            to_money_or_zero(exact_sum("total_amount")).alias("revenue"),
            F.count_if(F.col("landing_date") > F.col("order_date")).alias(
                "late_orders"
            ),
        )

    def write(self, df: DataFrame, batch: Batch) -> None:
        if batch.previous:
            df = upsert(
                batch.previous.read("totals"), batch.replace("changed", df), self._KEYS
            )
        batch.replace("totals", df)

    def read(self) -> DataFrame:
        """Return the sales totals for all orders processed so far."""
        return self._store.latest.read("totals")


class CustomerTierStream(StreamJob):
    """Tracks each customer's total spend and current tier, emitting only the changed customers in each micro-batch."""

    output_mode = "update"
    has_large_state = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ladder: TierThresholds = LOYALTY_TIERS,
        gate: Gate = DEFAULT_GATE,
    ):
        super().__init__(spark, root, gate)
        self._ladder = ladder

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        orders = drop_null_rows(
            get_accepted_orders(raw_orders, gate=self._gate), "customer_id"
        )
        customers = orders.groupBy("customer_id").agg(
            F.count("*").alias("order_count"),
            to_money(exact_sum("total_amount")).alias("spend"),
            F.max("order_date").alias("last_order_date"),
        )
        return customers.withColumn("tier", self._ladder.tier(F.col("spend")))

    def write(self, df: DataFrame, batch: Batch) -> None:
        batch.append("changes", df)
        batch.condense("changes", _get_latest_changes)

    def changes(self) -> DataFrame:
        """Return the full changelog, including the `batch_no` of each row."""
        return self._store.latest.read_appended("changes")

    def read(self) -> DataFrame:
        """Return the latest state of each customer."""
        return _get_latest_changes(self._store.latest.read_condensed("changes")).drop(
            "batch_no"
        )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return last_per_key(changes, ["customer_id"], ["batch_no"])
