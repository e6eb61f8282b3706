"""Incrementally maintain a stored SCD Type 2 dimension as new and late-arriving orders are merged or retracted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.history import diff_histories
from tillstar.operators.joins import join_null_safe
from tillstar.sources.batch_store import Batch, BatchStore
from tillstar.star.dimensions import Scd2Dimension


class StoredDimension:
    """An incrementally maintained SCD2 dimension that always matches a full rebuild from the orders merged so far.

    A late-arriving order can split, shift or remove existing versions, and the versions alone are not enough to work
    out how. Each batch therefore also persists its daily aggregates. A merge rebuilds the affected keys from those
    aggregates and writes only their versions, which supersede the earlier ones at read time (merge-on-read).
    """

    def __init__(self, spark: SparkSession, root: str, dimension: Scd2Dimension):
        self._store = BatchStore(spark, root)
        self.dimension = dimension

    def merge(self, batch_id: str, orders: DataFrame) -> None:
        """Merge a batch of typed orders. Does nothing if `batch_id` has already been applied."""
        if batch_id not in self._store:
            with self._store.new_batch(batch_id) as batch:
                merge_orders(batch, self.dimension, orders)

    def withdraw(
        self, batch_id: str, orders: DataFrame, remaining_orders: DataFrame
    ) -> None:
        """Retract previously merged orders. Does nothing if `batch_id` has already been applied.

        A daily minimum price cannot be reversed by subtraction, so the affected days are re-aggregated from
        `remaining_orders`, which must include all remaining orders for those days.
        """
        if batch_id in self._store:
            return
        keys = [self.dimension.key, "order_date"]
        voided_keys = orders.select(keys).distinct()
        recomputed = self.dimension.days(
            join_null_safe(remaining_orders, voided_keys, keys, "semi")
        )
        daily_aggs = recomputed.unionByName(
            voided_keys.withColumn("voids_earlier", F.lit(True)),
            allowMissingColumns=True,
        )
        with self._store.new_batch(batch_id) as batch:
            _merge_days(
                batch, self.dimension, daily_aggs.fillna(False, "voids_earlier")
            )

    def read(self) -> DataFrame:
        """Read the dimension as of the latest completed batch."""
        return read_versions(self._store.latest, self.dimension)

    def last_revision(self) -> tuple[DataFrame, DataFrame]:
        """Return the (before, after) versions of the keys affected by the latest batch."""
        latest = self._store.latest
        keys = [self.dimension.key]
        new_versions = latest.read_additions("versions", [latest.number]).drop(
            "batch_no"
        )
        before = (
            read_versions(latest.previous, self.dimension)
            if latest.previous
            else new_versions.limit(0)
        )
        old_versions = join_null_safe(
            before, new_versions.select(keys).distinct(), keys, "semi"
        )
        return old_versions, new_versions.dropna(subset=self.dimension.version_no)

    def last_changes(self) -> DataFrame:
        """Return every version from before or after the latest batch, with its change type in `change`."""
        latest = self._store.latest
        dimension = self.dimension
        after = self.read()
        before = (
            read_versions(latest.previous, dimension)
            if latest.previous
            else after.limit(0)
        )
        value_columns = [
            dimension.version_no,
            dimension.tracked,
            "valid_to",
            "is_current",
        ]
        return diff_histories(before, after, [dimension.key], value_columns)


def merge_orders(batch: Batch, dimension: Scd2Dimension, orders: DataFrame) -> None:
    """Aggregate orders by day and write them as one batch of a `StoredDimension`."""
    _merge_days(
        batch,
        dimension,
        dimension.days(orders).withColumn("voids_earlier", F.lit(False)),
    )


def read_versions(batch: Batch, dimension: Scd2Dimension) -> DataFrame:
    """Read a `StoredDimension` as of `batch`, taking each key's versions from the last batch that wrote that key."""
    versions = batch.read_condensed("versions")
    if batch.previous:
        versions = _drop_superseded_rows(
            versions, versions.filter(F.col("batch_no") > 1), [dimension.key]
        )
    return versions.dropna(subset=dimension.version_no).drop("batch_no")


def _merge_days(batch: Batch, dimension: Scd2Dimension, daily_aggs: DataFrame) -> None:
    keys = [dimension.key]

    def combine_active_aggs(df: DataFrame) -> DataFrame:
        df = _drop_superseded_rows(
            df.filter(~F.col("voids_earlier")),
            df.filter("voids_earlier"),
            [*keys, "order_date"],
        )
        return dimension.combine(df).withColumn("voids_earlier", F.lit(False))

    new_aggs = batch.append("days", daily_aggs)
    batch.condense("days", combine_active_aggs)
    if batch.previous:
        affected_keys = new_aggs.select(keys).distinct()
        versions = dimension.versions(
            combine_active_aggs(
                join_null_safe(
                    batch.read_condensed("days"), affected_keys, keys, "semi"
                )
            )
        )
        # A row with a null version number is a tombstone: it hides earlier versions even if the key has no orders left.
        tombstones = new_aggs.filter("voids_earlier").select(keys).distinct()
        batch.append(
            "versions", versions.unionByName(tombstones, allowMissingColumns=True)
        )
    else:
        batch.append("versions", dimension.versions(new_aggs))
    batch.condense("versions", lambda _: read_versions(batch, dimension))


def _drop_superseded_rows(
    df: DataFrame, replacements: DataFrame, keys: list[str]
) -> DataFrame:
    """Drop rows whose keys have a replacement in a later batch. Compacted rows have a null `batch_no`, treated as 0."""
    latest_batches = replacements.groupBy(F.struct(keys).alias("_keys")).agg(
        F.max("batch_no").alias("_replaced_in")
    )
    is_superseded = (F.struct(keys) == F.col("_keys")) & (
        F.zeroifnull("batch_no") < F.col("_replaced_in")
    )
    return df.join(latest_batches, is_superseded, "anti")
