"""Run the streaming jobs by replaying the input tables in several batches, with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.star_schema import StarFolders
from tillstar.plans import inputs
from tillstar.sources.scratch import scratch_folder
from tillstar.sources.tables import Format, read_feed
from tillstar.star.dimensions import CUSTOMER_DIMENSION, PRODUCT_DIMENSION
from tillstar.star.orders import get_accepted_orders
from tillstar.streaming.corrections import CorrectionMatchStream
from tillstar.streaming.gate import DedupeStream, QualityGateStream
from tillstar.streaming.job import StreamJob
from tillstar.streaming.replay import replay_files, replay_tables
from tillstar.streaming.star import DimensionStream, FactStream
from tillstar.streaming.totals import CustomerTierStream, DailySalesStream


def _replay_orders(job: StreamJob, spark: SparkSession, data_dir: str) -> None:
    replay_tables(job, [(inputs.raw_orders(spark, data_dir), "landing_date")])


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate depot files as they arrive and return every row with its `destination` (staging or quarantine)."""
    job = QualityGateStream(spark, scratch_folder(spark, "gate-stream"))
    replay_files(job, read_feed(spark, data_dir, "landing_files"))
    staged = job.staging().select(F.lit("staging").alias("destination"), "*")
    quarantined = job.quarantine().select(F.lit("quarantine").alias("destination"), "*")
    return staged.unionByName(quarantined, allowMissingColumns=True)


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream, dropping duplicates re-sent within seven days."""
    job = DedupeStream(spark, scratch_folder(spark, "dedupe-stream"))
    _replay_orders(job, spark, data_dir)
    return job.read()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the order stream into sales per day, store and channel, including late orders."""
    job = DailySalesStream(spark, scratch_folder(spark, "sales-stream"))
    _replay_orders(job, spark, data_dir)
    return job.read()


def stream_customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each customer's spend and current tier from the order stream."""
    job = CustomerTierStream(spark, scratch_folder(spark, "tier-stream"))
    _replay_orders(job, spark, data_dir)
    return job.read()


def stream_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the product price history (SCD Type 2) from the order stream."""
    job = DimensionStream(
        spark, scratch_folder(spark, "product-stream"), PRODUCT_DIMENSION
    )
    _replay_orders(job, spark, data_dir)
    return job.read().select(
        "product_id", "product_sk", "unit_price", "valid_from", "valid_to", "is_current"
    )


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from the order stream against week-old dimensions, flagging facts with no matching version."""
    historical_orders, _ = inputs.split_earlier_and_recent(spark, data_dir)
    star = StarFolders(spark, scratch_folder(spark, "star"), Format.PARQUET)
    orders = get_accepted_orders(historical_orders)
    star.write(
        dim_product=PRODUCT_DIMENSION.build(orders),
        dim_customer=CUSTOMER_DIMENSION.build(orders),
    )
    job = FactStream(
        spark,
        scratch_folder(spark, "fact-stream"),
        star.read("dim_product"),
        star.read("dim_customer"),
    )
    _replay_orders(job, spark, data_dir)
    return job.read()


def stream_correction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each correction to the raw rows of its order, leaving nulls if the order did not arrive in time."""
    job = CorrectionMatchStream(spark, scratch_folder(spark, "correction-stream"))
    orders = inputs.raw_orders(spark, data_dir).select(
        "order_id", "quantity", "landing_date"
    )
    replay_tables(
        job,
        [
            (orders, "landing_date"),
            (read_feed(spark, data_dir, "order_corrections"), "sent_at"),
        ],
    )
    job.finish()
    return job.read()
