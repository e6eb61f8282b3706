"""Incremental load scenarios: each writes a table from earlier data and then applies newer batches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.dimension_merge import StoredDimension
from tillstar.jobs.fact_restatement import CHANGED_FACTS_SCHEMA, StoredFact
from tillstar.jobs.incremental_gate import IncrementalQualityGate
from tillstar.jobs.upserts import StoredOrders, StoredProfiles, StoredStores
from tillstar.jobs.warehouse import Warehouse
from tillstar.plans import inputs
from tillstar.sources.archive import extract_archive
from tillstar.sources.landing import (
    DEPOT_FILE_GLOB,
    folder_date,
    is_order_file,
    write_landing,
)
from tillstar.sources.scratch import scratch_folder
from tillstar.sources.tables import create_empty_df, read_feed
from tillstar.star.dimensions import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    Scd2Dimension,
    build_store_dimension,
)
from tillstar.star.orders import get_accepted_orders, deduplicate_orders

_SURROGATE_KEY_COLUMNS = (
    "old_product_sk",
    "product_sk",
    "old_customer_sk",
    "customer_sk",
)


def incremental_gate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate in two loads, interrupting and resuming the second, and return the per-folder report."""
    landing_dir = scratch_folder(spark, "landing")
    gate = IncrementalQualityGate(
        spark, landing_dir, scratch_folder(spark, "gate"), multi_line=True
    )
    earlier_df, recent_df = inputs.split_earlier_and_recent(spark, data_dir)
    write_landing(earlier_df, landing_dir)
    gate.run()
    write_landing(recent_df, landing_dir)
    gate.run(stop_after="staging")
    while gate.run():
        pass
    return gate.report()


def _merge_recent_batch(
    spark: SparkSession, data_dir: str, dimension: Scd2Dimension
) -> DataFrame:
    table = StoredDimension(spark, scratch_folder(spark, "dimension"), dimension)
    earlier_df, recent_df = inputs.split_earlier_and_recent(spark, data_dir)
    table.merge("earlier", get_accepted_orders(earlier_df))
    table.merge("recent", get_accepted_orders(recent_df))
    return table.last_changes()


def dim_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last week's batch into the stored price history and return each version's merge outcome."""
    return _merge_recent_batch(spark, data_dir, PRODUCT_DIMENSION)


def dim_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last week's batch into the stored tier history and return each version's merge outcome."""
    return _merge_recent_batch(spark, data_dir, CUSTOMER_DIMENSION)


def fact_sales_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last week's batch into the stored fact table and return the inserted or restated rows."""
    table = StoredFact(spark, scratch_folder(spark, "fact"))
    earlier_df, recent_df = inputs.split_earlier_and_recent(spark, data_dir)
    table.load("earlier", get_accepted_orders(earlier_df))
    table.load("recent", get_accepted_orders(recent_df))
    return table.last_changes().select(
        "change", "order_id", "order_date", "total_amount", *_SURROGATE_KEY_COLUMNS
    )


def nightly_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the depot files in three nightly runs, interrupting the last, and return each run's changes per table."""
    files_df = read_feed(spark, data_dir, "landing_files").filter(
        is_order_file(F.col("file_path"))
    )
    day = folder_date(F.col("file_path"))
    latest_days = [
        row.day
        for row in files_df.select(day.alias("day"))
        .distinct()
        .orderBy(F.desc("day"))
        .take(2)
    ]
    batch_filters = (
        ~day.isin(latest_days),
        day.isin(latest_days[1:]),
        day.isin(latest_days[:1]),
    )

    landing_dir = scratch_folder(spark, "landing")
    reports = []
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    file_glob = f"{landing_dir}/{DEPOT_FILE_GLOB}"
    for night, batch_filter in enumerate(batch_filters, start=1):
        extract_archive(files_df.filter(batch_filter), landing_dir)
        if night == len(batch_filters):
            warehouse.load(file_glob, stop_after="gate")
        has_loaded = warehouse.load(file_glob) is not None
        reports.append(
            warehouse.report(has_loaded).select(F.lit(night).alias("night"), "*")
        )
    return reduce(DataFrame.union, reports)


def delivery_recall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all depot files, roll back the day with the most failed rows, and return the deleted or restated facts."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.load(inputs.extract_depot_files(spark, data_dir))
    day = folder_date(F.col("source_file"))
    failure_counts_df = warehouse.read("quarantine").groupBy(day.alias("day")).count()
    days_to_recall = [
        row.day for row in failure_counts_df.orderBy(F.desc("count"), "day").take(1)
    ]
    has_recalled = (
        warehouse.recall(warehouse.loaded_files().filter(day.isin(days_to_recall)))
        is not None
    )
    changes_df = (
        warehouse.facts.last_changes()
        if has_recalled
        else create_empty_df(spark, CHANGED_FACTS_SCHEMA)
    )
    return changes_df.select(
        "change",
        "source_file",
        "order_id",
        "order_date",
        "total_amount",
        *_SURROGATE_KEY_COLUMNS,
    )


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections and cancellations to the stored orders and return the remaining orders."""
    table = StoredOrders(spark, scratch_folder(spark, "orders"))
    table.create(deduplicate_orders(inputs.orders(spark, data_dir, "landing_date")))
    table.merge("corrections", read_feed(spark, data_dir, "order_corrections"))
    return table.read()


def customer_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profile changes in monthly batches by `received_at` and return the current profiles."""
    table = StoredProfiles(spark, scratch_folder(spark, "profiles"))
    updates_df = read_feed(spark, data_dir, "customer_updates")
    received_at = F.col("received_at")
    months = updates_df.agg(
        F.sort_array(F.collect_set(F.trunc(received_at.cast("date"), "month")))
    ).first()[0]
    for month in months:
        in_month = (received_at >= F.lit(month)) & (
            received_at < F.add_months(F.lit(month), 1)
        )
        table.merge(month.isoformat(), updates_df.filter(in_month))
    return table.read()


def dim_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the store dimension's placeholder attributes from the store directory and return all stores."""
    table = StoredStores(spark, scratch_folder(spark, "stores"))
    table.create(build_store_dimension(inputs.orders(spark, data_dir)))
    table.merge("directory", read_feed(spark, data_dir, "store_directory"))
    return table.read()
