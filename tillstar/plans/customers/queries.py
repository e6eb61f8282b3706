"""Customer history from external systems, identity resolution and data erasure."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.customers import identity, loyalty, profiles
from tillstar.operators import periods
from tillstar.jobs.erasure import (
    build_customer_tables,
    get_deleted_customers,
    erase_customers,
)
from tillstar.jobs.star_schema import write_keyed_star
from tillstar.plans import inputs
from tillstar.quality.gate import DEFAULT_GATE, with_source_file
from tillstar.session import run_concurrently
from tillstar.sources.scratch import scratch_folder
from tillstar.sources.tables import Format, read_feed, write_table
from tillstar.star.dimensions import CUSTOMER_DIMENSION


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's name, email and city from the profile change feed."""
    return profiles.profile_history(read_feed(spark, data_dir, "customer_updates"))


def customer_history_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the tier history and the profile history into one timeline per customer."""
    tiers_df = CUSTOMER_DIMENSION.build(inputs.orders(spark, data_dir))
    return profiles.build_combined_history(
        tiers_df, customer_profile_history(spark, data_dir)
    )


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each customer's imported tier periods for overlaps, gaps, invalid date ranges and incorrect flags."""
    return periods.audit(read_feed(spark, data_dir, "loyalty_periods"), "customer_id")


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the imported tier periods into a valid SCD Type 2 history, quarantining unusable periods."""
    return loyalty.repair_periods(
        read_feed(spark, data_dir, "loyalty_periods"),
        scratch_folder(spark, "quarantine"),
    )


def overlapping_period_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each order's tier in the imported periods, without join fan-out where periods overlap."""
    orders_df = inputs.orders(spark, data_dir).select(
        "order_id", "customer_id", "order_date"
    )
    return loyalty.with_imported_tier(
        orders_df, read_feed(spark, data_dir, "loyalty_periods")
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same person, based on shared emails and loyalty cards."""
    return identity.link_accounts(read_feed(spark, data_dir, "customer_updates"))


def merged_account_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to its surviving account after all merges, with the tier for their combined spend."""
    return identity.resolve_account_merges(
        read_feed(spark, data_dir, "account_merges"), inputs.orders(spark, data_dir)
    )


def customer_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five tables with customer data, erase customers with deleted profiles, and return per-table counts."""
    root = scratch_folder(spark, "erasure")
    raw_df = with_source_file(inputs.raw_orders(spark, data_dir))
    updates_df = read_feed(spark, data_dir, "customer_updates")
    write_compacted = partial(write_table, compact=True)
    write_tasks = [
        partial(write_compacted, DEFAULT_GATE.staging_rows(raw_df), f"{root}/staging"),
        partial(
            write_compacted, DEFAULT_GATE.quarantine_rows(raw_df), f"{root}/quarantine"
        ),
        partial(write_keyed_star, inputs.orders(spark, data_dir), f"{root}/star"),
        partial(
            write_compacted,
            profiles.profile_history(updates_df),
            f"{root}/profiles",
            Format.PARQUET,
        ),
    ]
    run_concurrently(spark, write_tasks)
    tables = build_customer_tables(
        f"{root}/staging",
        f"{root}/quarantine",
        f"{root}/star",
        f"{root}/profiles",
        compact=True,
    )
    return erase_customers(tables, get_deleted_customers(updates_df), f"{root}/journal")
