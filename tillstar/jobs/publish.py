"""Publish the star schema as typed tables in the Spark catalog."""

from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import to_exact_amount, to_money
from tillstar.jobs.nightly import ReconciliationError
from tillstar.jobs.star_schema import StarFolders
from tillstar.operators.profile import compute_cardinalities
from tillstar.schemas import STAR_SCHEMAS
from tillstar.session import run_concurrently
from tillstar.sources import filesystem
from tillstar.sources.tables import Format, write_table


def publish_star(
    folders: StarFolders, warehouse_root: str, database: str = "default"
) -> dict[str, int]:
    """Register the five tables as `<database>.<table>`, creating the database if needed, and return their row counts.

    Each call writes to a new release directory. The catalog is pointed at it only after all five tables have loaded
    without malformed values and their row counts match the source. Until then, or if loading fails, queries still
    see the previous release. Earlier releases are not deleted.
    """
    spark = folders.spark
    release = StarFolders(
        spark, f"{warehouse_root}/release-{uuid4().hex}", Format.PARQUET
    )
    counts = run_concurrently(
        spark,
        [
            partial(_load_release_table, folders, release, table)
            for table in STAR_SCHEMAS
        ],
    )
    if not spark.catalog.databaseExists(database):
        sql_args = {
            "name": database,
            "location": filesystem.qualify_path(spark, warehouse_root),
        }
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            sql_args,
        )
    for table, schema in STAR_SCHEMAS.items():
        name = f"{database}.{table}"
        location = filesystem.qualify_path(spark, release.path(table))
        if spark.catalog.tableExists(name):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
                {"name": name, "location": location},
            )
        else:
            spark.catalog.createTable(name, location, Format.PARQUET.value, schema)
    return dict(zip(STAR_SCHEMAS, counts))


def _load_release_table(folders: StarFolders, release: StarFolders, table: str) -> int:
    source_count = write_table(
        folders.read(table, mode="FAILFAST"), release.path(table), Format.PARQUET
    )
    loaded_count = release.read(table).count()
    if loaded_count != source_count:
        raise ReconciliationError(
            f"{table} has {source_count} rows in its folder, but {loaded_count} were loaded"
        )
    return loaded_count


def verify_published(spark: SparkSession, database: str = "default") -> DataFrame:
    """Return row, null and distinct counts per published table and column, comparing amounts at cent precision."""

    def normalize_column(name: str, dtype: str) -> Column:
        return (
            to_money(to_exact_amount(F.col(name))) if dtype == "double" else F.col(name)
        ).alias(name)

    profiles = []
    for table in STAR_SCHEMAS:
        df = spark.table(f"{database}.{table}")
        profile = compute_cardinalities(
            df.select([normalize_column(name, dtype) for name, dtype in df.dtypes])
        )
        profiles.append(profile.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)
