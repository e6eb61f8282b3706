"""Alternative views of product and customer history that are not stored in the star schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import sum_exact_amounts, to_money, to_money_or_zero
from tillstar.operators.filters import drop_null_rows
from tillstar.operators.history import VALIDITY_COLUMNS, NullRule, build_scd2_history
from tillstar.operators.joins import LookupTable
from tillstar.operators.keyed import first_per_key
from tillstar.sources.scratch import materialize
from tillstar.star.dimensions import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    CustomerDimension,
    ProductDimension,
)


def build_daily_price_detail(orders: DataFrame) -> DataFrame:
    """Return the inputs to product versioning: each daily minimum price and that of the previous order date."""
    previous_price = F.lag("unit_price").over(
        Window.partitionBy("product_id").orderBy("order_date")
    )
    return PRODUCT_DIMENSION.days(orders).withColumn("previous_price", previous_price)


def build_price_histories(
    orders: DataFrame, null_policies: Sequence[NullRule]
) -> DataFrame:
    """Build one price history per null-price policy (`null_rule`) in a single scan, ignoring undated orders."""
    daily_prices = materialize(PRODUCT_DIMENSION.days(orders)).dropna(
        subset="order_date"
    )
    columns = [
        "product_id",
        "product_sk",
        "unit_price",
        *VALIDITY_COLUMNS,
        "is_current",
    ]
    histories = [
        ProductDimension(nulls=policy)
        .versions(daily_prices)
        .select(F.lit(policy.value).alias("null_rule"), *columns)
        for policy in null_policies
    ]
    return reduce(DataFrame.unionByName, histories)


def build_label_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the name and category recorded on each product's orders.

    Each day uses its most frequent pair, which filters out occasional misspellings. Ties go to the pair sorting first.
    """
    daily_keys = ["product_id", "order_date"]
    label_columns = ["product_name", "category"]
    label_counts = (
        drop_null_rows(orders, "order_date", *label_columns)
        .groupBy(*daily_keys, *label_columns)
        .count()
    )
    most_frequent_labels = first_per_key(
        label_counts, daily_keys, [-F.col("count"), *label_columns]
    )
    return build_scd2_history(
        most_frequent_labels, ["product_id"], "order_date", label_columns
    )


def build_daily_spend_detail(
    orders: DataFrame, customer_dimension: CustomerDimension = CUSTOMER_DIMENSION
) -> DataFrame:
    """Return the inputs to tier versioning: each customer's daily spend, cumulative spend, tier and previous tier."""
    return customer_dimension.running_spend(customer_dimension.days(orders)).select(
        "customer_id",
        "order_date",
        to_money(F.col("spend")).alias("daily_spend"),
        "cumulative_spend",
        "tier",
        F.lag("tier")
        .over(Window.partitionBy("customer_id").orderBy("order_date"))
        .alias("previous_tier"),
    )


def with_prior_tier(
    orders: DataFrame, customer_dimension: CustomerDimension = CUSTOMER_DIMENSION
) -> DataFrame:
    """Add `prior_spend` and `prior_tier`: the customer's cumulative spend and tier before the order date.

    The dimension's tier includes same-day orders, which introduces look-ahead bias for decisions made at checkout.
    Undated orders are excluded from the spend, and orders with a null customer or date get nulls.
    """
    join_keys = ["customer_id", "order_date"]
    has_join_keys = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    prior_days_window = (
        Window.partitionBy("customer_id")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = customer_dimension.days(orders).withColumn(
        "earlier",
        sum_exact_amounts(F.when(has_join_keys, F.col("spend")), prior_days_window),
    )
    prior_spend = F.when(has_join_keys, to_money_or_zero(F.col("earlier")))
    daily_prior_spend = running_totals.select(
        *join_keys, "order_count", prior_spend.alias("prior_spend")
    )
    orders_with_spend = LookupTable(
        daily_prior_spend, join_keys, row_count="order_count"
    ).add_to(orders)
    return orders_with_spend.withColumn(
        "prior_tier",
        F.when(has_join_keys, customer_dimension.ladder.tier(F.col("prior_spend"))),
    )
