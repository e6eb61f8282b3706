"""Writing, reading and auditing the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import inputs
from tillstar.quality import deliveries
from tillstar.sources.archive import read_archived_lines
from tillstar.sources.landing import read_landing, scan_landing, write_landing
from tillstar.sources.scratch import scratch_folder
from tillstar.sources.tables import read_feed


def landing_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw orders as CSV partitioned by day and channel, and read them back."""
    landing_dir = scratch_folder(spark, "landing")
    write_landing(inputs.raw_orders(spark, data_dir), landing_dir)
    return read_landing(spark, landing_dir, multi_line=True).drop("source_file")


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the depot order files, even if malformed, as a row of strings with its source file."""
    return scan_landing(spark, inputs.extract_depot_files(spark, data_dir))


def landing_path_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each landing folder whose day or channel does not match the partition path."""
    return deliveries.count_partition_mismatches(landing_scan(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each depot file's status and malformed line count as a pre-load check."""
    return deliveries.audit_files(
        read_archived_lines(read_feed(spark, data_dir, "landing_files"))
    )


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every expected daily delivery, flagging those that are missing or of unusual volume for their weekday."""
    return deliveries.check_delivery_volumes(inputs.raw_orders(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of each day's orders, to size the lookback window for loads."""
    return deliveries.compute_arrival_delays(
        inputs.orders(spark, data_dir, "landing_date")
    )
