"""Checks for duplicate orders and unmatched returns, which distort a customer's spend and loyalty tier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import exact_sum, to_money, to_money_or_zero
from tillstar.functions.tiers import LOYALTY_TIERS, TierThresholds
from tillstar.operators.filters import drop_null_rows
from tillstar.operators.history import running_window
from tillstar.schemas import ORDER_COLUMNS
from tillstar.star.orders import deduplicate_orders

_PLACEHOLDER_ID_PATTERN = r"\A[0-]*\z"


def find_spend_inflated_by_duplicates(
    orders: DataFrame, thresholds: TierThresholds = LOYALTY_TIERS
) -> DataFrame:
    """Find customers whose `spend` exceeds their deduplicated `true_spend`, with the tier for each amount.

    Only the latest record per order id by `landing_date` counts, even if it changed the order. Null ids and the
    all-zero placeholder do not identify an order, so those rows are deduplicated only when they match exactly.
    """
    is_missing_id = F.coalesce(
        F.col("order_id").rlike(_PLACEHOLDER_ID_PATTERN), F.lit(True)
    )
    dedup_key = F.when(is_missing_id, F.to_json(F.struct(*ORDER_COLUMNS))).otherwise(
        F.col("order_id")
    )
    latest_orders = deduplicate_orders(orders.withColumn("order_id", dedup_key))
    all_amounts = orders.select(
        "customer_id", "total_amount", F.lit(1).alias("extra_copies")
    )
    deduplicated_amounts = latest_orders.select(
        "customer_id",
        F.col("total_amount").alias("once"),
        F.lit(-1).alias("extra_copies"),
    )
    combined = drop_null_rows(
        all_amounts.unionByName(deduplicated_amounts, allowMissingColumns=True),
        "customer_id",
    )
    customer_totals = combined.groupBy("customer_id").agg(
        F.sum("extra_copies").alias("extra_copies"),
        to_money(exact_sum("total_amount")).alias("spend"),
        to_money_or_zero(exact_sum("once")).alias("true_spend"),
    )
    tier_columns = {
        "tier": thresholds.tier(F.col("spend")),
        "true_tier": thresholds.tier(F.col("true_spend")),
    }
    return customer_totals.filter(F.col("spend") > F.col("true_spend")).withColumns(
        tier_columns
    )


def find_excess_returns(orders: DataFrame) -> DataFrame:
    """Find days on which a customer returned more of a product than they held, with the excess as `unmatched_units`.

    Same-day purchases count; later ones do not. Units held never fall below zero, so the unmatched quantity is the
    amount by which the running balance drops below its previous minimum.
    """
    key_columns = ["customer_id", "product_id"]
    units = F.col("quantity").cast("bigint")
    daily_units = (
        drop_null_rows(orders, "customer_id", "order_date", "quantity")
        .groupBy(*key_columns, "order_date")
        .agg(
            F.sum(units).alias("net_units"),
            F.sum(F.greatest(-units, F.lit(0))).alias("returned_units"),
        )
    )
    date_window = Window.partitionBy(key_columns).orderBy("order_date")
    balances = daily_units.withColumn(
        "balance", F.sum("net_units").over(running_window(date_window))
    )
    previous_min = F.least(
        F.min("balance").over(date_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    unmatched_units = (previous_min - F.col("balance")).alias("unmatched_units")
    return balances.select(
        *key_columns, "order_date", "returned_units", unmatched_units
    ).filter(F.col("unmatched_units") > 0)
