"""Forecast daily order counts per store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.calendar import date_sequence, fill_missing_days
from tillstar.operators.filters import drop_null_rows
from tillstar.sources.scratch import materialize

# Lookback window, in weeks, for the median chain-wide volume per weekday.
LEVEL_WEEKS = 5

# Half-life of the exponential decay used to weight a store's daily share of chain-wide orders.
SHARE_HALF_LIFE_DAYS = 42


def forecast_orders(
    orders: DataFrame, cutoff: Column, horizon_days: int = 14
) -> DataFrame:
    """Return `forecast_orders` and `actual_orders` for each store seen by the cutoff and each day of the horizon.

    Store-level daily counts are too noisy to show weekly seasonality, so the forecast is the median chain-wide volume
    for the weekday times the store's share of the chain. The median is robust to holidays and spikes of re-sent orders,
    and each day's shares sum to one, so no single day can dominate them. Orders dated after the cutoff are used only
    for `actual_orders`.
    """
    daily_counts = materialize(
        drop_null_rows(orders, "store_id", "order_date")
        .groupBy("store_id", F.col("order_date").alias("date"))
        .agg(F.count("*").alias("actual_orders"))
    )
    history = daily_counts.filter(F.col("date") <= cutoff)
    chain_totals = history.groupBy("date").agg(
        F.sum("actual_orders").alias("chain_orders")
    )

    horizon_dates = date_sequence(
        F.date_add(cutoff, 1), F.date_add(cutoff, horizon_days)
    )
    future = fill_missing_days(
        daily_counts,
        history.select("store_id").distinct(),
        "date",
        horizon_dates,
        ["actual_orders"],
    )
    return (
        future.withColumn("weekday", F.weekday("date"))
        .join(_compute_store_shares(history, chain_totals, cutoff), "store_id")
        .join(
            F.broadcast(_compute_weekday_volumes(chain_totals, cutoff)),
            "weekday",
            "left",
        )
        .select(
            "store_id",
            "date",
            "actual_orders",
            (F.col("share") * F.col("volume")).alias("forecast_orders"),
        )
        .fillna({"forecast_orders": 0.0})
    )


def _compute_weekday_volumes(chain_totals: DataFrame, cutoff: Column) -> DataFrame:
    recent_totals = chain_totals.filter(
        F.col("date") > F.date_sub(cutoff, 7 * LEVEL_WEEKS)
    )
    return recent_totals.groupBy(F.weekday("date").alias("weekday")).agg(
        F.median("chain_orders").alias("volume")
    )


def _compute_store_shares(
    history: DataFrame, chain_totals: DataFrame, cutoff: Column
) -> DataFrame:
    weight = F.pow(0.5, F.datediff(cutoff, "date") / SHARE_HALF_LIFE_DAYS)
    daily_share = F.col("actual_orders") / F.col("chain_orders")
    weighted_shares = (
        history.join(chain_totals, "date")
        .groupBy("store_id")
        .agg(F.sum(weight * daily_share).alias("weighted"))
    )
    return weighted_shares.select(
        "store_id",
        F.try_divide("weighted", chain_totals.agg(F.sum(weight)).scalar()).alias(
            "share"
        ),
    )
