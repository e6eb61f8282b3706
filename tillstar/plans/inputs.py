"""Input datasets shared by multiple queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.calendar import compute_date_range
from tillstar.sources.archive import extract_archive
from tillstar.sources.landing import DEPOT_FILE_GLOB
from tillstar.sources.scratch import scratch_folder
from tillstar.sources.tables import read_feed
from tillstar.star.orders import get_accepted_orders

RECENT_DAYS = 7


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw orders as strings, with their landing folder."""
    return read_feed(spark, data_dir, "raw_orders")


def orders(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Return the orders that pass the quality gate, cast to their target types."""
    return get_accepted_orders(raw_orders(spark, data_dir), *extra_cols)


def get_last_landing_date(spark: SparkSession, data_dir: str) -> Column:
    """Return the latest landing date as a constant column."""
    return compute_date_range(raw_orders(spark, data_dir), "landing_date").last


def split_earlier_and_recent(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the raw orders by landing date into two batches: before and within the last seven days."""
    raw_df = raw_orders(spark, data_dir)
    is_recent = F.col("landing_date") > F.date_sub(
        get_last_landing_date(spark, data_dir), RECENT_DAYS
    )
    return raw_df.filter(~is_recent), raw_df.filter(is_recent)


def extract_depot_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived depot files into a new landing directory and return the glob for its order files."""
    landing_dir = scratch_folder(spark, "landing")
    extract_archive(read_feed(spark, data_dir, "landing_files"), landing_dir)
    return f"{landing_dir}/{DEPOT_FILE_GLOB}"
