"""Key checks on raw orders: duplicates, referential integrity and cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import format_month
from tillstar.functions.text import empty_as_null
from tillstar.operators.joins import LookupTable
from tillstar.operators.profile import duplicate_keys, find_orphan_keys
from tillstar.operators.sketches import distinct_estimate, distinct_sketch
from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.schemas import PARTITION_COLUMNS, ID_COLUMNS, ORDER_COLUMNS


def find_duplicate_order_ids(raw_orders: DataFrame) -> DataFrame:
    """Find duplicate order ids, treating missing ids as one id. A `variant_count` of 1 means exact duplicates.

    Duplicates are detected from the id column alone, so only their rows reach the expensive distinct counts.
    """
    orders = raw_orders.fillna({"order_id": ""})
    duplicate_ids = duplicate_keys(orders, ["order_id"]).withColumn(
        "repeated", F.lit(True)
    )
    duplicate_rows = (
        LookupTable(duplicate_ids, ["order_id"], row_count="row_count")
        .add_to(orders)
        .filter("repeated")
    )
    payload = F.struct([name for name in ORDER_COLUMNS if name != "order_id"])
    return duplicate_rows.groupBy(
        empty_as_null(F.col("order_id")).alias("order_id")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(payload).alias("variant_count"),
        F.count_distinct(*PARTITION_COLUMNS).alias("folder_count"),
        F.min("landing_date").alias("first_landed"),
        F.max("landing_date").alias("last_landed"),
    )


def find_rejected_product_ids(
    raw_orders: DataFrame, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Return each raw product id that the quality gate rejects, with its row count and first landing date."""
    rejected_by_id = raw_orders.filter(gate.rules["invalid_product_id"]).groupBy(
        "product_id"
    )
    return rejected_by_id.agg(
        F.count("*").alias("row_count"), F.min("landing_date").alias("first_landed")
    )


def find_orphan_ids(
    raw_orders: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find product, store and customer ids that are missing from the master tables, using exact string matching."""
    parent_tables = {
        "product_id": products,
        "store_id": stores,
        "customer_id": customers,
    }
    return find_orphan_keys(
        raw_orders, parent_tables, F.min("landing_date").alias("first_landed")
    )


def build_daily_id_sketches(raw_orders: DataFrame) -> DataFrame:
    """Compute the non-missing count (`present_rows`) and a distinct-count `sketch` per landing date and id column."""
    id_columns = {name: empty_as_null(F.col(name)) for name in ID_COLUMNS}
    aggregates = [
        F.struct(
            F.count(column).alias("present_rows"),
            distinct_sketch(column).alias("sketch"),
        ).alias(name)
        for name, column in id_columns.items()
    ]
    per_day = raw_orders.groupBy("landing_date").agg(*aggregates)
    per_column = per_day.unpivot(
        "landing_date", list(ID_COLUMNS), "key_column", "summary"
    )
    return per_column.select("landing_date", "key_column", "summary.*")


def estimate_distinct_ids(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per `period` (day, month and 'all') using only the `build_daily_id_sketches` output."""
    day = F.col("landing_date")
    periods = daily_sketches.withColumn(
        "period",
        F.explode(F.array(day.cast("string"), format_month(day), F.lit("all"))),
    )
    return periods.groupBy("period", "key_column").agg(
        F.sum("present_rows").alias("present_rows"),
        distinct_estimate("sketch").alias("distinct_estimate"),
    )
