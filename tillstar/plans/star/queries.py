"""The star schema's individual tables, their variants, and the jobs that write them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.nightly import run_nightly
from tillstar.jobs.publish import publish_star, verify_published
from tillstar.jobs.star_schema import StarFolders, run_star_schema, write_keyed_star
from tillstar.operators.history import VALIDITY_COLUMNS, NullRule
from tillstar.operators.joins import LookupTable
from tillstar.operators.point_in_time import PointInTimeLookup
from tillstar.plans import inputs
from tillstar.quality.gate import DEFAULT_GATE
from tillstar.sources.scratch import scratch_folder
from tillstar.sources.tables import create_literal_df, write_table
from tillstar.star import facts, variants
from tillstar.star.dimensions import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    build_date_dimension,
    build_store_dimension,
)
from tillstar.star.orders import deduplicate_orders
from tillstar.star.reconciliation import reconcile_daily_loads

# Use a separate database so that tables backed by scratch directories do not replace permanently published tables.
DRY_RUN_DATABASE = "star_rehearsal"


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted orders with typed columns and a total amount."""
    return inputs.orders(spark, data_dir)


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accepted orders by order id, keeping the latest delivered so that re-sent orders count once."""
    return deduplicate_orders(inputs.orders(spark, data_dir, "landing_date"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per day from the first order date to the last."""
    return build_date_dimension(inputs.orders(spark, data_dir))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension, with one row per store that has an order."""
    return build_store_dimension(inputs.orders(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product dimension, with a new version for each price change."""
    return PRODUCT_DIMENSION.build(inputs.orders(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with a new version for each loyalty tier change."""
    return CUSTOMER_DIMENSION.build(inputs.orders(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: each accepted order with the product and customer versions valid on its date."""
    return facts.build_sales_fact(inputs.orders(spark, data_dir))


def fact_sales_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table with business keys and unique version keys for joining to the dimensions."""
    return write_keyed_star(
        inputs.orders(spark, data_dir), scratch_folder(spark, "keyed-star")
    )


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized reporting table: each order with attributes from all four dimensions as of its date."""
    return facts.build_wide_sales(inputs.orders(spark, data_dir))


def pit_join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time join orders to the product dimension, returning both the order price and the version price."""
    orders_df = inputs.orders(spark, data_dir)
    price = F.col("unit_price").alias("version_price")
    versions_df = PRODUCT_DIMENSION.build(orders_df).select(
        "product_id", "product_sk", price, *VALIDITY_COLUMNS
    )
    sales_df = orders_df.select("order_id", "product_id", "order_date", "unit_price")
    return PointInTimeLookup(versions_df, "product_id", "order_date").add_to(sales_df)


def pit_join_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time join orders to the customer dimension, adding the version and tier as of the order date."""
    orders_df = inputs.orders(spark, data_dir)
    versions_df = CUSTOMER_DIMENSION.build(orders_df).select(
        "customer_id", "customer_sk", "tier", *VALIDITY_COLUMNS
    )
    sales_df = orders_df.select("order_id", "customer_id", "order_date")
    return PointInTimeLookup(versions_df, "customer_id", "order_date").add_to(sales_df)


def join_store_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to the store and date dimensions, keeping orders that have no store or no date."""
    orders_df = inputs.orders(spark, data_dir)
    store_lookup = LookupTable(build_store_dimension(orders_df), ["store_id"])
    date_lookup = LookupTable(
        build_date_dimension(orders_df).withColumnRenamed("date", "order_date"),
        ["order_date"],
    )
    return date_lookup.add_to(
        store_lookup.add_to(
            orders_df.select("order_id", "store_id", "order_date", "total_amount")
        )
    )


def daily_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's minimum price per order date and the previous day's, which drive its price versions."""
    return variants.build_daily_price_detail(inputs.orders(spark, data_dir))


def dim_product_null_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price history under the two stricter null policies: version days without a price, or skip them."""
    return variants.build_price_histories(
        inputs.orders(spark, data_dir), [NullRule.VERSION, NullRule.SKIP]
    )


def dim_product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of product names and categories as recorded at the point of sale."""
    return variants.build_label_history(inputs.orders(spark, data_dir))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's daily spend, cumulative spend and tier, which drive their tier versions."""
    return variants.build_daily_spend_detail(inputs.orders(spark, data_dir))


def tier_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's cumulative spend and tier prior to the order date."""
    orders_df = variants.with_prior_tier(inputs.orders(spark, data_dir))
    return orders_df.select(
        "order_id", "customer_id", "order_date", "prior_spend", "prior_tier"
    )


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts per landing date, and count the facts with no matching dimension row."""
    return reconcile_daily_loads(inputs.raw_orders(spark, data_dir))


def _stage_and_build_star(
    spark: SparkSession, data_dir: str
) -> tuple[StarFolders, dict[str, int]]:
    root = scratch_folder(spark, "star")
    write_table(
        DEFAULT_GATE.staging_rows(inputs.raw_orders(spark, data_dir)), f"{root}/staging"
    )
    return StarFolders(spark, f"{root}/star"), run_star_schema(
        spark, f"{root}/staging", f"{root}/star"
    )


def star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw orders, run the star schema job, and return the row counts of its five tables."""
    _, counts = _stage_and_build_star(spark, data_dir)
    return create_literal_df(
        spark,
        [{"table_name": table, "row_count": count} for table, count in counts.items()],
    )


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, publish it to the `star_rehearsal` database, and profile every published column."""
    folders, _ = _stage_and_build_star(spark, data_dir)
    publish_star(folders, scratch_folder(spark, "warehouse"), DRY_RUN_DATABASE)
    return verify_published(spark, DRY_RUN_DATABASE)


def landing_to_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on the depot files, stop after the dimensions, resume, and return the stored fact table."""
    file_glob = inputs.extract_depot_files(spark, data_dir)
    output_dir = scratch_folder(spark, "nightly")
    run_nightly(
        spark,
        file_glob,
        output_dir,
        "first-night",
        allow_empty=True,
        stop_after="dimensions",
    )
    return run_nightly(
        spark, file_glob, output_dir, "first-night", allow_empty=True
    ).read("fact_sales")
