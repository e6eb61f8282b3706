"""The sales fact table: one row per order, with the product and customer versions valid on the order date.

Customers are joined before products because that join may shuffle the orders, and the rows are narrowest at that point.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import calendar_attributes
from tillstar.operators.history import VALIDITY_COLUMNS, surrogate_key
from tillstar.operators.point_in_time import PointInTimeLookup
from tillstar.schemas import STAR_SCHEMAS
from tillstar.session import run_concurrently
from tillstar.star.dimensions import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    CustomerDimension,
    ProductDimension,
    Scd2Dimension,
    store_labels,
)

FACT_COLUMNS = tuple(STAR_SCHEMAS["fact_sales"].names)
KEYED_FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "store_id",
    "order_date",
    "product_key",
    "customer_key",
    "quantity",
    "total_amount",
)


def with_derived_dimension_values(
    orders: DataFrame, column_mappings: Mapping[Scd2Dimension, Mapping[str, str]]
) -> DataFrame:
    """Add columns from dimensions derived from the same orders, with nulls where no version matches.

    `column_mappings` holds the column mapping passed to each dimension's `lookup`. The lookups are built concurrently.
    """
    build_tasks = [
        partial(dimension.lookup, orders, **column_mapping)
        for dimension, column_mapping in column_mappings.items()
    ]
    for lookup in run_concurrently(orders.sparkSession, build_tasks):
        orders = lookup.add_to(orders)
    return orders


def with_version_numbers(
    orders: DataFrame,
    product_dimension: ProductDimension = PRODUCT_DIMENSION,
    customer_dimension: CustomerDimension = CUSTOMER_DIMENSION,
) -> DataFrame:
    """Add `product_sk` and `customer_sk` from dimensions derived from the same orders."""
    return with_derived_dimension_values(
        orders,
        {
            customer_dimension: {"customer_sk": "version_no"},
            product_dimension: {"product_sk": "version_no"},
        },
    )


def build_sales_fact(
    orders: DataFrame,
    product_dimension: ProductDimension = PRODUCT_DIMENSION,
    customer_dimension: CustomerDimension = CUSTOMER_DIMENSION,
) -> DataFrame:
    """Build the sales fact table. Prices and amounts come from the order, not from the dimension version."""
    return with_version_numbers(orders, product_dimension, customer_dimension).select(
        *FACT_COLUMNS
    )


class VersionResolver:
    """Point-in-time lookup of any orders against existing product and customer dimensions, such as stored ones."""

    def __init__(
        self,
        dim_product: DataFrame,
        dim_customer: DataFrame,
        product_column: str = "product_sk",
        customer_column: str = "customer_sk",
    ):
        histories = {
            "customer_id": dim_customer.select(
                "customer_id", customer_column, *VALIDITY_COLUMNS
            ),
            "product_id": dim_product.select(
                "product_id", product_column, *VALIDITY_COLUMNS
            ),
        }
        build_tasks = [
            partial(PointInTimeLookup, history, key, "order_date")
            for key, history in histories.items()
        ]
        self._histories = run_concurrently(dim_product.sparkSession, build_tasks)

    def add_to(self, orders: DataFrame) -> DataFrame:
        """Add the configured column from each dimension, with nulls where no version covers the order date."""
        resolved = orders
        for lookup in self._histories:
            resolved = lookup.add_to(resolved, keys_from=orders)
        return resolved


def with_surrogate_key(
    versions: DataFrame, natural_key: str, output_column: str
) -> DataFrame:
    """Add a unique, deterministic surrogate key to an SCD Type 2 dimension for facts to join on."""
    return versions.withColumn(
        output_column, surrogate_key(F.col(natural_key), F.col("valid_from"))
    )


def build_keyed_fact(
    orders: DataFrame, dim_product: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Build the fact table with the surrogate keys that `with_surrogate_key` assigns to the given dimensions.

    Each key is 64 characters derived from the id and `valid_from`, so only that date is carried through the
    joins. Rows are then sorted by customer within each partition so that repeated keys compress well.
    """
    resolver = VersionResolver(
        dim_product.withColumn("_product_from", F.col("valid_from")),
        dim_customer.withColumn("_customer_from", F.col("valid_from")),
        "_product_from",
        "_customer_from",
    )
    facts = resolver.add_to(orders).sortWithinPartitions("customer_id", "order_date")
    surrogate_keys = {
        "product_key": surrogate_key(F.col("product_id"), F.col("_product_from")),
        "customer_key": surrogate_key(F.col("customer_id"), F.col("_customer_from")),
    }
    return facts.withColumns(surrogate_keys).select(*KEYED_FACT_COLUMNS)


def build_wide_sales(orders: DataFrame) -> DataFrame:
    """Build a denormalized sales table with attributes from all four dimensions as of each order date.

    Store and calendar attributes are computed directly from the store id and order date, so they need no join.
    """
    order_columns = [
        "order_id",
        "customer_id",
        "product_id",
        "store_id",
        "order_date",
        "channel",
        "quantity",
        "total_amount",
    ]
    store_columns = store_labels(F.col("store_id"))
    calendar_columns = calendar_attributes(F.col("order_date"))
    product_columns = PRODUCT_DIMENSION.labels(F.col("product_id"))
    column_mappings = {
        CUSTOMER_DIMENSION: {"tier": "tier"},
        PRODUCT_DIMENSION: {"product_sk": "version_no", "version_price": "unit_price"},
    }
    return with_derived_dimension_values(orders, column_mappings).select(
        *order_columns,
        *[
            F.when(F.isnotnull("product_sk"), label).alias(name)
            for name, label in product_columns.items()
        ],
        "version_price",
        "tier",
        store_columns["city"].alias("store_city"),
        store_columns["region"].alias("region"),
        *[
            calendar_columns[name].alias(name)
            for name in ("quarter", "day_of_week", "is_weekend")
        ],
    )
