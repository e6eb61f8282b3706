"""Star schema job: build four dimensions and the sales fact table from staging, one directory per table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.quality_gate import read_staging
from tillstar.schemas import STAR_SCHEMAS
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.tables import Format, read_table, write_table
from tillstar.star.dimensions import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    CustomerDimension,
    ProductDimension,
    Scd2Dimension,
    build_date_dimension,
    build_store_dimension,
)
from tillstar.star.facts import (
    FACT_COLUMNS,
    VersionResolver,
    build_keyed_fact,
    with_surrogate_key,
)
from tillstar.star.orders import parse_orders


@dataclass(frozen=True)
class StarFolders:
    """Reads and writes the five star schema tables under a root directory."""

    spark: SparkSession
    root: str
    file_format: Format = Format.CSV

    def path(self, table: str) -> str:
        """Return the directory of a table."""
        return f"{self.root}/{table}"

    def read(self, table: str, **options: str | bool) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(
            self.spark,
            self.path(table),
            STAR_SCHEMAS[table],
            self.file_format,
            **options,
        )

    def write(self, **tables: DataFrame) -> dict[str, int]:
        """Overwrite the given tables concurrently and return their row counts."""
        writes = [
            partial(write_table, df, self.path(name), self.file_format)
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def write_dimensions(
        self,
        orders: DataFrame,
        products: ProductDimension = PRODUCT_DIMENSION,
        customers: CustomerDimension = CUSTOMER_DIMENSION,
    ) -> dict[str, int]:
        """Rebuild and overwrite the four dimensions from the orders and return their row counts."""
        return self.write(
            dim_date=build_date_dimension(orders),
            dim_store=build_store_dimension(orders),
            dim_product=products.build(orders),
            dim_customer=customers.build(orders),
        )

    def write_fact(self, orders: DataFrame) -> int:
        """Resolve each order's versions in the stored dimensions, overwrite the fact table and return its row count."""
        facts = VersionResolver(
            self.read("dim_product"), self.read("dim_customer")
        ).add_to(orders)
        return write_table(
            facts.select(*FACT_COLUMNS), self.path("fact_sales"), self.file_format
        )


def load_staged_orders(
    spark: SparkSession,
    staging_path: str,
    file_format: Format = Format.CSV,
    *,
    drop_copies: bool = False,
    drop_undated: bool = False,
) -> DataFrame:
    """Parse staging once and materialize it as a typed columnar table, so each star table reads only its columns."""
    orders = parse_orders(read_staging(spark, staging_path, file_format))
    if drop_undated:
        orders = orders.dropna(subset="order_date")
    if drop_copies:
        orders = orders.distinct()
    return materialize(orders.drop("product_name", "category"))


def run_star_schema(
    spark: SparkSession,
    staging_path: str,
    output_root: str,
    *,
    file_format: Format = Format.CSV,
    products: ProductDimension = PRODUCT_DIMENSION,
    customers: CustomerDimension = CUSTOMER_DIMENSION,
    drop_copies: bool = False,
    drop_undated: bool = False,
) -> dict[str, int]:
    """Rebuild all five tables from staging and return the row count of each.

    By default every staged row becomes a fact row. `drop_copies` removes exact duplicates, and `drop_undated`
    drops orders without a parseable date.
    """
    star = StarFolders(spark, output_root, file_format)
    with scratch_scope():
        orders = load_staged_orders(
            spark,
            staging_path,
            file_format,
            drop_copies=drop_copies,
            drop_undated=drop_undated,
        )
        row_counts = star.write_dimensions(orders, products, customers)
        return row_counts | {"fact_sales": star.write_fact(orders)}


def write_keyed_star(orders: DataFrame, output_root: str) -> DataFrame:
    """Write both SCD2 dimensions and the fact table as compact Parquet, linked by surrogate keys; return the facts."""
    spark = orders.sparkSession

    def write_and_reload(table: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{output_root}/{table}", Format.PARQUET, compact=True)
        return read_table(spark, f"{output_root}/{table}", df.schema, Format.PARQUET)

    def write_dimension(
        table: str, dimension: Scd2Dimension, key_name: str
    ) -> DataFrame:
        return write_and_reload(
            table, with_surrogate_key(dimension.build(orders), dimension.key, key_name)
        )

    dim_product, dim_customer = run_concurrently(
        spark,
        [
            partial(write_dimension, "dim_product", PRODUCT_DIMENSION, "product_key"),
            partial(
                write_dimension, "dim_customer", CUSTOMER_DIMENSION, "customer_key"
            ),
        ],
    )
    with scratch_scope():
        return write_and_reload(
            "fact_sales", build_keyed_fact(orders, dim_product, dim_customer)
        )
