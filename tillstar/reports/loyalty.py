"""Reports on customer movement between loyalty tiers.

These reports read the customer timeline, which has one row per customer and order date with the dimension version
in effect on that date. This avoids joining orders to versions or exploding customers into calendar days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.dates import format_month, week_start
from tillstar.functions.money import sum_exact_amounts, to_money_or_zero
from tillstar.operators.calendar import (
    compute_date_range,
    date_sequence,
    fill_missing_days,
    materialize_with_date_ranges,
)
from tillstar.operators.history import running_window
from tillstar.sources.tables import create_literal_df
from tillstar.star.dimensions import CUSTOMER_DIMENSION, CustomerDimension


def _build_customer_timeline(
    orders: DataFrame, dimension: CustomerDimension
) -> DataFrame:
    return dimension.timeline(dimension.days(orders))


def _customer_date_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("order_date")


def _has_version() -> Column:
    """Return whether a timeline row belongs to a version that a point-in-time lookup can match."""
    return F.col("customer_id").isNotNull() & F.col("valid_from").isNotNull()


def compute_tier_revenue(
    orders: DataFrame, dimension: CustomerDimension = CUSTOMER_DIMENSION
) -> DataFrame:
    """Aggregate monthly orders, customers and revenue by tier at the time of sale and current tier."""
    full_history_window = _customer_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_columns = {
        "month": F.trunc("order_date", "month"),
        "tier_at_sale": F.when(_has_version(), F.col("tier")),
        "tier_now": F.when(
            F.col("customer_id").isNotNull(), F.last("tier").over(full_history_window)
        ),
    }
    # The timeline is already partitioned by customer, so this counts customers without another large shuffle.
    per_customer = (
        _build_customer_timeline(orders, dimension)
        .withColumns(group_columns)
        .groupBy("customer_id", *group_columns)
        .agg(
            F.sum("order_count").alias("orders"),
            sum_exact_amounts("spend").alias("spend"),
        )
    )
    totals = per_customer.groupBy(*group_columns).agg(
        F.sum("orders").alias("order_count"),
        F.count("customer_id").alias("customers"),
        to_money_or_zero(sum_exact_amounts("spend")).alias("revenue"),
    )
    return totals.withColumn("month", format_month(F.col("month")))


def compute_tier_population(
    orders: DataFrame, dimension: CustomerDimension = CUSTOMER_DIMENSION
) -> DataFrame:
    """Count customers per tier and calendar day as a running total of entries minus exits."""
    effective_tier = F.when(_has_version(), F.col("tier"))
    is_version_start = F.col("starts_version")
    daily_transitions = (
        _build_customer_timeline(orders, dimension)
        .select(
            F.col("order_date").alias("date"),
            F.when(is_version_start, effective_tier).alias("entered"),
            F.when(
                is_version_start, F.lag(effective_tier).over(_customer_date_window())
            ).alias("exited"),
        )
        .groupBy("date", "entered", "exited")
        .count()
    )
    transitions, date_range = materialize_with_date_ranges(daily_transitions, "date")
    directions = ["entered", "exited"]
    tier_flows = (
        transitions.unpivot(["date", "count"], directions, "direction", "tier")
        .groupBy("date", "tier")
        .agg(
            *[
                F.sum(F.when(F.col("direction") == name, F.col("count"))).alias(name)
                for name in directions
            ]
        )
    )
    tiers = create_literal_df(
        orders.sparkSession, [{"tier": name} for name in dimension.ladder.names]
    )
    daily_series = fill_missing_days(
        tier_flows, tiers, "date", date_sequence(*date_range), directions
    )
    population = F.sum(F.col("entered") - F.col("exited")).over(
        running_window(Window.partitionBy("tier").orderBy("date"))
    )
    return daily_series.select(
        "date", "tier", population.alias("customers"), *directions
    )


def compute_tier_transitions(
    orders: DataFrame, dimension: CustomerDimension = CUSTOMER_DIMENSION
) -> DataFrame:
    """Count transitions per month and tier pair, with the median and maximum days spent in the previous tier."""
    version_starts = _build_customer_timeline(orders, dimension).filter(
        F.col("starts_version") & _has_version()
    )
    transitions = version_starts.select(
        "customer_id",
        format_month(F.col("order_date")).alias("month"),
        F.lag("tier").over(_customer_date_window()).alias("from_tier"),
        F.col("tier").alias("to_tier"),
        F.datediff(
            "order_date", F.lag("order_date").over(_customer_date_window())
        ).alias("days"),
    ).dropna(subset="from_tier")
    group_columns = ["month", "from_tier", "to_tier"]
    row_number = F.row_number().over(
        Window.partitionBy("customer_id", *group_columns).orderBy("days")
    )
    # The exact median keeps one counter per distinct `days` value, so its memory is bounded by the date range.
    return (
        transitions.withColumn("is_first", row_number == 1)
        .groupBy(group_columns)
        .agg(
            F.count("*").alias("moves"),
            F.count_if("is_first").alias("customers"),
            F.median("days").alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )


def build_month_end_snapshots(
    orders: DataFrame, dimension: CustomerDimension = CUSTOMER_DIMENSION
) -> DataFrame:
    """Snapshot each customer's version and spend at every month end. The final snapshot is on the last order date."""
    last_order_date = compute_date_range(orders, "order_date").last
    month = F.trunc("order_date", "month")
    superseded_month = F.coalesce(
        F.lead(month).over(_customer_date_window()),
        F.add_months(F.trunc(last_order_date, "month"), 1),
    )
    customer_months = (
        _build_customer_timeline(orders, dimension)
        .filter(_has_version())
        .withColumn("months", _month_index(superseded_month) - _month_index(month))
        .filter(F.col("months") > 0)
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
    )
    snapshot_date = F.least(
        F.last_day(F.add_months("order_date", F.col("later"))), last_order_date
    )
    return customer_months.select(
        snapshot_date.alias("snapshot_date"),
        "customer_id",
        F.col("version_no").alias("customer_sk"),
        "tier",
        (F.datediff(snapshot_date, "valid_from") + 1).alias("days_in_tier"),
        F.col("cumulative_spend").alias("spend_to_date"),
    )


def _month_index(day: Column) -> Column:
    return 12 * F.year(day) + F.month(day)


def build_weekly_cohorts(
    orders: DataFrame, dimension: CustomerDimension = CUSTOMER_DIMENSION
) -> DataFrame:
    """Group customers into cohorts by first order week and compute weekly retention and top-tier customer counts."""
    week = week_start(F.col("order_date"))
    is_top_tier = (_has_version() & (F.col("tier") == dimension.ladder.names[-1])).cast(
        "int"
    )
    latest_per_week = (
        _build_customer_timeline(orders, dimension)
        .filter(F.col("order_date").isNotNull())
        .withColumn(
            "ends_week", ~F.lead(week).over(_customer_date_window()).eqNullSafe(week)
        )
        .filter("ends_week")
    )
    # Orders without a customer have no cohort, but are kept at this stage because they extend the date range.
    customer_weeks = latest_per_week.select(
        F.when(
            F.col("customer_id").isNotNull(),
            F.min(week).over(running_window(_customer_date_window())),
        ).alias("cohort_week"),
        week.alias("week"),
        (
            is_top_tier - F.lag(is_top_tier, default=0).over(_customer_date_window())
        ).alias("gained"),
    )
    totals = customer_weeks.groupBy("cohort_week", "week").agg(
        F.count("*").alias("active"), F.sum("gained").alias("gained")
    )
    weekly_totals, date_range = materialize_with_date_ranges(totals, "week")
    cohorts = weekly_totals.select("cohort_week").dropna().distinct()
    weekly_series = fill_missing_days(
        weekly_totals,
        cohorts,
        "week",
        date_sequence(F.col("cohort_week"), date_range.last, 7),
        ["active", "gained"],
    )

    cumulative_window = running_window(
        Window.partitionBy("cohort_week").orderBy("week")
    )
    cohort_size = F.first("active").over(cumulative_window)
    return weekly_series.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        cohort_size.alias("cohort_size"),
        F.col("active").alias("active_customers"),
        (F.col("active") / cohort_size).alias("retention"),
        F.sum("gained").over(cumulative_window).alias("gold_customers"),
    )
