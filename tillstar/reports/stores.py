"""Reports on store performance over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import format_month
from tillstar.functions.money import (
    AMOUNT_PARTS,
    sum_exact_amounts,
    exact_sum,
    to_money,
)
from tillstar.operators.calendar import (
    date_sequence,
    fill_missing_days,
    materialize_with_date_ranges,
)
from tillstar.operators.filters import drop_null_rows
from tillstar.operators.history import running_window
from tillstar.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    approx_quantiles,
)

# There is one sketch per store and day, so each is limited to 8 KiB, giving a standard error of 1.2%.
STORE_DAY_PRECISION = 13

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_daily_trend(orders: DataFrame) -> DataFrame:
    """Compute revenue per store and calendar day, with trailing 7-day and month-to-date totals and a 7-day lag."""
    totals = orders.groupBy(
        F.col("store_id").cast("bigint").alias("store_id"),
        F.col("order_date").alias("date"),
    ).agg(F.count("*").alias("order_count"), exact_sum("total_amount").alias("amount"))
    daily_totals, date_range = materialize_with_date_ranges(
        totals.select("store_id", "date", "order_count", "amount.*"), "date"
    )
    stores = daily_totals.select("store_id").dropna().distinct()
    daily_series = fill_missing_days(
        daily_totals,
        stores,
        "date",
        date_sequence(*date_range),
        ["order_count", *AMOUNT_PARTS],
    )
    store_window = Window.partitionBy("store_id").orderBy("date")
    store_month_window = Window.partitionBy(
        "store_id", F.trunc("date", "month")
    ).orderBy("date")
    amount = F.struct(*AMOUNT_PARTS)
    metrics = {
        "revenue": amount,
        "revenue_7d": sum_exact_amounts(amount, store_window.rowsBetween(-6, 0)),
        "revenue_mtd": sum_exact_amounts(amount, running_window(store_month_window)),
        "revenue_week_before": F.lag(amount, 7).over(store_window),
    }
    rounded_metrics = [to_money(F.col(name)).alias(name) for name in metrics]
    return daily_series.withColumns(metrics).select(
        "store_id", "date", "order_count", *rounded_metrics
    )


def active_customers(orders: DataFrame, window_days: int = 28) -> DataFrame:
    """Count orders and estimate distinct customers over a trailing window, per store and calendar day.

    Orders are scanned once to build a sketch per store and day; each window merges those sketches.
    """
    sketches = orders.groupBy("store_id", "order_date").agg(
        F.count("customer_id").alias("orders"),
        distinct_sketch("customer_id", STORE_DAY_PRECISION).alias("sketch"),
    )
    daily_sketches, date_range = materialize_with_date_ranges(sketches, "order_date")
    active_days = daily_sketches.dropna(subset=["store_id", "order_date"]).filter(
        F.col("orders") > 0
    )
    window_end_dates = date_sequence(
        F.col("order_date"),
        F.least(F.date_add("order_date", window_days - 1), date_range.last),
    )
    date_spine = active_days.select(
        "store_id", F.explode(window_end_dates).alias("date")
    ).distinct()
    trailing_window = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    return date_spine.join(
        active_days.withColumnRenamed("order_date", "date"), date_spine.columns, "left"
    ).select(
        "store_id",
        "date",
        F.sum("orders").over(trailing_window).alias("window_orders"),
        distinct_estimate("sketch", trailing_window).alias("active_customers"),
    )


def estimate_amount_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order amounts per store and month."""
    monthly_stats = (
        drop_null_rows(orders, "store_id", "order_date", "total_amount")
        .groupBy("store_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            approx_quantiles("total_amount", list(QUANTILES.values())).alias("amounts"),
        )
    )
    quantile_columns = [
        F.col("amounts")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return monthly_stats.select(
        "store_id",
        format_month(F.col("month")).alias("month"),
        "order_count",
        *quantile_columns
    )
