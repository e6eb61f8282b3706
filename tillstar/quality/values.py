"""Checks on accepted orders, covering values that the quality gate does not validate."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import parse_plain_int
from tillstar.operators.filters import drop_null_rows, filter_rows
from tillstar.operators.joins import LookupTable
from tillstar.operators.ranks import exact_median
from tillstar.operators.rules import Rules

# Values normally produced by the point-of-sale systems.
CHANNELS = ("online", "in-store")
QUANTITY_RANGE = (1, 5)
PRICE_RANGE = (5.0, 500.0)

_REQUIRED_COLUMNS = ("customer_id", "store_id", "quantity", "unit_price", "order_date")
_LABEL_COLUMNS = {"name": "product_name", "category": "category"}


def build_value_rules(
    quantity_range: tuple[int, int] = QUANTITY_RANGE,
    price_range: tuple[float, float] = PRICE_RANGE,
    channels: Sequence[str] = CHANNELS,
) -> Rules:
    """Build type, range and domain rules for typed orders with a `landing_date` column. Ranges are inclusive."""
    return {
        **{f"no_{name}": F.col(name).isNull() for name in _REQUIRED_COLUMNS},
        "quantity_range": ~F.col("quantity").between(*quantity_range),
        "price_range": ~F.col("unit_price").between(*price_range),
        "future_date": F.col("order_date") > F.col("landing_date"),
        "unknown_channel": F.col("channel").isNull()
        | ~F.col("channel").isin(*channels),
    }


def find_price_outliers(orders: DataFrame, factor: float = 4.0) -> DataFrame:
    """Find orders priced at or below zero, or more than `factor` times above or below the product's monthly median."""
    price = F.col("unit_price")
    median = F.col("median")
    order_columns = ["order_id", "product_id", "order_date", "unit_price"]
    group_columns = ["product_id", "month"]
    priced_orders = drop_null_rows(orders, "unit_price", "order_date").select(
        *order_columns, F.trunc("order_date", "month").alias("month")
    )
    median_lookup = LookupTable(
        exact_median(
            filter_rows(priced_orders, price > 0), group_columns, "unit_price"
        ).drop("group_rows"),
        group_columns,
    )
    outlier_type = (
        F.when(price <= 0, "not_positive")
        .when(price < median / factor, "low")
        .when(price > median * factor, "high")
    )
    classified = median_lookup.add_to(priced_orders).select(
        *order_columns, median.alias("median_price"), outlier_type.alias("kind")
    )
    return drop_null_rows(classified, "kind")


def find_label_conflicts(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each product's distinct names and categories in orders, and the orders that conflict with the catalog.

    Labels are trimmed, NFC-normalized and lowercased before comparison. Normalization runs on each product's
    distinct labels rather than on every order.
    """
    by_raw_label = orders.groupBy("product_id", *_LABEL_COLUMNS.values())
    order_labels = by_raw_label.agg(
        F.count("*").alias("orders"), F.lit(False).alias("listed")
    )
    catalog_labels = catalog.select(
        parse_plain_int(F.col("product_id")),
        *_LABEL_COLUMNS.values(),
        F.lit(0),
        F.lit(True),
    )
    raw_labels = order_labels.union(catalog_labels).unpivot(
        ["product_id", "orders", "listed"],
        list(_LABEL_COLUMNS.values()),
        "field",
        "text",
    )
    normalized_labels = (
        raw_labels.withColumn("label", _normalize_label(F.trim("text")))
        .groupBy("product_id", "field", "label")
        .agg(F.sum("orders").alias("orders"), F.max("listed").alias("listed"))
    )

    def count_orders_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("orders")).otherwise(0))

    aggregates = []
    for prefix, field in _LABEL_COLUMNS.items():
        is_used = (
            (F.col("field") == field)
            & F.col("label").isNotNull()
            & (F.col("orders") > 0)
        )
        aggregates.append(F.count_if(is_used).alias(f"{prefix}_variants"))
        aggregates.append(
            count_orders_if(is_used & ~F.col("listed")).alias(f"{prefix}_conflicts")
        )
    product_stats = normalized_labels.groupBy("product_id").agg(
        F.max("listed").alias("in_catalog"),
        count_orders_if(F.col("field") == "product_name").alias("order_count"),
        *aggregates,
    )
    return product_stats.where(F.col("order_count") > 0)


def _normalize_label(label: Column) -> Column:
    """NFC-normalize and lowercase in a UDF: Spark lacks Unicode normalization and `lower` can be locale-dependent."""

    @F.pandas_udf("string")
    def to_nfc_lowercase(labels: pd.Series) -> pd.Series:
        return labels.map(
            lambda text: unicodedata.normalize("NFC", text).lower(), na_action="ignore"
        )

    return to_nfc_lowercase(label)
