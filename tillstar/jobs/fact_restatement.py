"""Maintain a stored fact table, restating facts when dimension history changes retroactively."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.jobs.dimension_merge import StoredDimension
from tillstar.operators.calendar import compute_date_range
from tillstar.operators.point_in_time import PointInTimeLookup
from tillstar.schemas import INT, STAR_SCHEMAS, TEXT
from tillstar.session import run_concurrently, default_settings
from tillstar.sources.ledger import MarkerLedger
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.tables import (
    NULL_PARTITION_VALUE,
    Format,
    partition_writer,
    read_table,
    rebalance,
)
from tillstar.star.dimensions import CUSTOMER_DIMENSION, PRODUCT_DIMENSION
from tillstar.star.facts import FACT_COLUMNS, VersionResolver

STEPS = ("receive", "dimensions", "prepare", "publish")

_PREVIOUS_KEY_COLUMNS = {
    "product_sk": "old_product_sk",
    "customer_sk": "old_customer_sk",
}

# Stored facts keep their business keys for later version lookups, and their source file so they can be deleted by file.
_STORED_FACT_SCHEMA = (
    StructType([*STAR_SCHEMAS["fact_sales"]])
    .add("product_id", INT)
    .add("customer_id", INT)
    .add("source_file", TEXT)
)
CHANGED_FACTS_SCHEMA = (
    StructType([*_STORED_FACT_SCHEMA])
    .add("old_product_sk", INT)
    .add("old_customer_sk", INT)
    .add("change", TEXT)
)
_ORDER_COLUMNS = [
    name for name in _STORED_FACT_SCHEMA.names if name not in _PREVIOUS_KEY_COLUMNS
]

# Prepared facts are partitioned by `change`, which has three values. One open writer per value avoids a per-task sort.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class StoredFact:
    """The sales fact table, stored as Parquet partitioned by order date, together with its two SCD2 dimensions.

    A batch inserts or deletes facts, and restates existing facts whose dimension versions are renumbered as a result.
    The affected keys and date ranges are derived from the versions alone. Only partitions with an inserted, deleted or
    restated fact are written to an intermediate table and then overwritten, so an interrupted batch can always be
    completed by rerunning it. The initial load, which is the largest, has no data to lose and writes directly.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._ledger = MarkerLedger(spark, f"{root}/_loads")
        self._received_path = f"{root}/received"
        self._prepared_path = f"{root}/prepared"
        self.path = f"{root}/fact_sales"
        self.products = StoredDimension(spark, f"{root}/dim_product", PRODUCT_DIMENSION)
        self.customers = StoredDimension(
            spark, f"{root}/dim_customer", CUSTOMER_DIMENSION
        )

    def load(
        self, batch_id: str, orders: DataFrame, stop_after: str | None = None
    ) -> None:
        """Load a batch of typed orders with an optional `source_file` column. Idempotent per `batch_id`."""
        if "source_file" not in orders.columns:
            orders = orders.withColumn("source_file", F.lit(None).cast("string"))
        inserts = orders.select(*_ORDER_COLUMNS, F.lit("insert").alias("change"))
        self._apply(
            batch_id,
            inserts,
            lambda stored_dim: stored_dim.merge(batch_id, self.last_received()),
            stop_after,
        )

    def recall(
        self, batch_id: str, files: DataFrame, stop_after: str | None = None
    ) -> None:
        """Delete all facts whose `source_file` is listed in `files`. Idempotent per `batch_id`."""
        recalled_facts = self.read().join(files, "source_file", "semi")
        deletes = recalled_facts.withColumnsRenamed(_PREVIOUS_KEY_COLUMNS).withColumn(
            "change", F.lit("delete")
        )

        def retract_orders(stored_dim: StoredDimension) -> None:
            received = self.last_received()
            stored_dim.withdraw(
                batch_id,
                received,
                self._remaining(
                    self.read().filter(
                        _date_partition_filter(_collect_order_dates(received))
                    )
                ),
            )

        self._apply(batch_id, deletes, retract_orders, stop_after, is_recall=True)

    def read(self) -> DataFrame:
        """Read the stored facts, including `product_id`, `customer_id` and `source_file`."""
        return self._read(self.path, _STORED_FACT_SCHEMA)

    def last_received(self) -> DataFrame:
        """Return the latest batch's inserts or deletes (see `change`), without their new surrogate keys."""
        return self._read(self._received_path, CHANGED_FACTS_SCHEMA)

    def last_changes(self) -> DataFrame:
        """Return the latest batch's inserts, deletes and restatements (see `change`) with old and new surrogate keys."""
        if self._is_first_load():
            return self._read(self.path, CHANGED_FACTS_SCHEMA).withColumn(
                "change", F.lit("insert")
            )
        return (
            self._read(self._prepared_path, CHANGED_FACTS_SCHEMA)
            .dropna(subset="change")
            .union(self._deleted())
        )

    def last_revision(self) -> tuple[DataFrame, DataFrame]:
        """Return the (before, after) state of the facts affected by the latest batch."""
        changes = self.last_changes()
        before = changes.filter(F.col("change") != "insert").withColumns(
            {name: F.col(old_name) for name, old_name in _PREVIOUS_KEY_COLUMNS.items()}
        )
        return before.select(*FACT_COLUMNS), changes.filter(
            F.col("change") != "delete"
        ).select(*FACT_COLUMNS)

    def _apply(
        self,
        batch_id: str,
        changes: DataFrame,
        update_dimension: Callable[[StoredDimension], None],
        stop_after: str | None,
        is_recall: bool = False,
    ) -> None:
        steps = (
            partial(changes.write.mode("overwrite").parquet, self._received_path),
            partial(self._for_both_dimensions, update_dimension),
            partial(self._prepare, is_recall),
            partial(self._publish, is_recall),
        )
        with scratch_scope():
            self._ledger.run_in_turn(batch_id, dict(zip(STEPS, steps)), stop_after)

    def _prepare(self, is_recall: bool) -> None:
        if self._is_first_load():
            return
        facts = self.read()
        corrections = self._for_both_dimensions(self._corrections)
        existing_facts = facts.filter(
            _date_partition_filter(self._changed_dates(facts, corrections))
        )
        restated = _restate_facts(
            self._remaining(existing_facts) if is_recall else existing_facts,
            corrections,
        )
        writer = restated.unionByName(
            self._inserts(), allowMissingColumns=True
        ).write.partitionBy("change")
        with default_settings(self._spark, _CONCURRENT_WRITER_CONF):
            writer.option("partitionOverwriteMode", "static").parquet(
                self._prepared_path, "overwrite"
            )

    def _corrections(self, stored_dim: StoredDimension) -> PointInTimeLookup:
        """Build a lookup of the new version (possibly null) for each key and date range whose version changed."""
        key = stored_dim.dimension.key
        version_col = stored_dim.dimension.version_no
        before, after = (
            df.select(key, "valid_from", version_col).dropna(subset=key)
            for df in stored_dim.last_revision()
        )
        version_starts = before.withColumnRenamed(version_col, "former").unionByName(
            after, allowMissingColumns=True
        )
        window = Window.partitionBy(key).orderBy("valid_from")
        # Versions are contiguous, so the running max is the effective version. A null `valid_from` matches no fact.
        old_version, new_version = (
            F.max(F.when(F.isnotnull("valid_from"), F.col(name))).over(window)
            for name in ("former", version_col)
        )
        had_orders = F.count("former").over(window) > 0
        periods = version_starts.select(
            key,
            "valid_from",
            F.date_sub(F.lead("valid_from").over(window), 1).alias("valid_to"),
            new_version.alias(version_col),
            (had_orders & ~new_version.eqNullSafe(old_version)).alias(
                _moved(version_col)
            ),
        )
        is_non_empty = F.col("valid_from") <= F.coalesce("valid_to", "valid_from")
        return PointInTimeLookup(
            periods.filter(is_non_empty & F.col(_moved(version_col))), key, "order_date"
        )

    def _changed_dates(
        self, facts: DataFrame, corrections: list[PointInTimeLookup]
    ) -> set[str | None]:
        """Return the batch's order dates, which need no fact scan, plus all other dates with a fact to restate."""
        batch_dates = _collect_order_dates(self.last_received())
        min_date = compute_date_range(
            reduce(DataFrame.union, [lookup.starts() for lookup in corrections]),
            "valid_from",
        ).first
        candidate_facts = facts.filter(
            ~_date_partition_filter(batch_dates) & (F.col("order_date") >= min_date)
        )
        return batch_dates | _collect_order_dates(
            _restate_facts(candidate_facts, corrections).dropna(subset="change")
        )

    def _publish(self, is_recall: bool) -> None:
        facts = (
            self._inserts()
            if self._is_first_load()
            else self._read(self._prepared_path, CHANGED_FACTS_SCHEMA)
        )
        rebalanced = rebalance(facts.select(_STORED_FACT_SCHEMA.names), ["order_date"])
        partition_writer(rebalanced, ["order_date"], Format.PARQUET).save(self.path)
        if is_recall and (dates_with_deletes := _collect_order_dates(self._deleted())):
            empty_df = (
                facts.select(_STORED_FACT_SCHEMA.names).drop("order_date").limit(0)
            )
            for empty_date in dates_with_deletes - _collect_order_dates(facts):
                empty_df.write.parquet(
                    f"{self.path}/order_date={empty_date or NULL_PARTITION_VALUE}",
                    "overwrite",
                )

    def _inserts(self) -> DataFrame:
        """Return the new facts with surrogate keys. They only reference dimension keys affected by this batch."""
        orders = (
            self.last_received()
            .filter(F.col("change") == "insert")
            .select(*_ORDER_COLUMNS, "change")
        )
        return VersionResolver(
            self.products.last_revision()[1], self.customers.last_revision()[1]
        ).add_to(orders)

    def _deleted(self) -> DataFrame:
        return self.last_received().filter(F.col("change") == "delete")

    def _remaining(self, facts: DataFrame) -> DataFrame:
        """Filter out the facts that the current batch deletes."""
        recalled_files = self._deleted().select("source_file").distinct()
        return (
            facts
            if recalled_files.isEmpty()
            else facts.join(recalled_files, "source_file", "anti")
        )

    def _for_both_dimensions(self, action: Callable[[StoredDimension], object]) -> list:
        return run_concurrently(
            self._spark,
            [
                partial(action, stored_dim)
                for stored_dim in (self.customers, self.products)
            ],
        )

    def _is_first_load(self) -> bool:
        return len(self._ledger) <= len(STEPS)

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return read_table(self._spark, path, schema, Format.PARQUET).select(
            schema.names
        )


def _moved(version_col: str) -> str:
    """Return the name of the flag column that distinguishes a version corrected to null from an unchanged one."""
    return f"_{version_col}_moved"


def _restate_facts(facts: DataFrame, corrections: list[PointInTimeLookup]) -> DataFrame:
    """Return the facts with their old and new surrogate keys, setting `change` to "restate" where they differ."""
    restated = facts.withColumnsRenamed(_PREVIOUS_KEY_COLUMNS)
    for lookup in corrections:
        restated = lookup.add_to(restated, keys_from=facts)
    new_keys = {
        name: F.when(F.col(_moved(name)), F.col(name)).otherwise(F.col(old_name))
        for name, old_name in _PREVIOUS_KEY_COLUMNS.items()
    }
    flags = [_moved(name) for name in new_keys]
    return restated.withColumns(
        {"change": F.when(F.coalesce(*flags), "restate"), **new_keys}
    ).drop(*flags)


def _collect_order_dates(rows: DataFrame) -> set[str | None]:
    """Collect the distinct order dates as strings. The result is small: at most one value per calendar day."""
    dates = rows.select("order_date").distinct()
    return {
        row[0] for row in dates.select(F.col("order_date").cast("string")).collect()
    }


def _date_partition_filter(dates: set[str | None]) -> Column:
    """Build a predicate that matches facts on the given order dates and allows partition pruning."""
    date_array = F.split(
        F.lit(",".join(date or NULL_PARTITION_VALUE for date in dates)), ","
    )
    return F.array_contains(
        date_array,
        F.coalesce(F.col("order_date").cast("string"), F.lit(NULL_PARTITION_VALUE)),
    )
