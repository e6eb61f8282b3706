"""Streaming jobs that build dimensions and facts from raw orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.dimension_merge import merge_orders, read_versions
from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.sources.batch_store import Batch
from tillstar.star.dimensions import Scd2Dimension
from tillstar.star.facts import VersionResolver
from tillstar.star.orders import get_accepted_orders
from tillstar.streaming.job import StreamJob


class DimensionStream(StreamJob):
    """Maintains an SCD Type 2 dimension over all orders read so far, restating history for late-arriving orders."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dimension: Scd2Dimension,
        gate: Gate = DEFAULT_GATE,
    ):
        super().__init__(spark, root, gate)
        self._dimension = dimension

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        orders = get_accepted_orders(raw_orders, gate=self._gate)
        # Column pruning does not cross the foreachBatch boundary, so drop unused columns here.
        return orders.select(self._dimension.key, "order_date", self._dimension.measure)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        merge_orders(batch, self._dimension, batch_df)

    def read(self) -> DataFrame:
        """Return the dimension as of the latest batch."""
        return read_versions(self._store.latest, self._dimension)


class FactStream(StreamJob):
    """Builds facts by joining orders to a snapshot of the dimensions taken when the job was created.

    Facts with no matching product or customer version are kept and flagged as `unresolved`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dim_product: DataFrame,
        dim_customer: DataFrame,
        gate: Gate = DEFAULT_GATE,
    ):
        super().__init__(spark, root, gate)
        self._resolver = VersionResolver(dim_product, dim_customer)

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        orders = get_accepted_orders(raw_orders, gate=self._gate)
        return orders.select(
            "order_id", "customer_id", "product_id", "order_date", "total_amount"
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        is_unresolved = F.col("product_sk").isNull() | F.col("customer_sk").isNull()
        facts = self._resolver.add_to(batch_df).select(
            *batch_df.columns, "product_sk", "customer_sk"
        )
        batch.append("facts", facts.withColumn("unresolved", is_unresolved))

    def read(self) -> DataFrame:
        """Return all facts written so far."""
        return self._store.latest.read_appended("facts").drop("batch_no")
