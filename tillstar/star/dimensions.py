"""The date, store, product and customer dimensions, derived from typed orders.

The two SCD Type 2 dimensions are built in three steps: aggregate orders to one row per key and day, compare each day
with the previous one, and start a new version on each change. Daily aggregates from separate batches of orders can
be merged, which allows a stored dimension to incorporate late-arriving orders.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import sum_exact_amounts, exact_sum, to_money
from tillstar.functions.tiers import LOYALTY_TIERS, TierThresholds
from tillstar.operators.calendar import build_calendar_dimension
from tillstar.operators.history import (
    VALIDITY_COLUMNS,
    NullRule,
    build_validity_ranges,
    flag_version_starts,
    assign_version_numbers,
    running_window,
)
from tillstar.operators.joins import LookupTable
from tillstar.operators.point_in_time import PointInTimeLookup

# Orders carry no master data, so descriptive attributes are placeholders, selected by id modulo the number of values.
STORE_CITIES = ("New York", "Los Angeles", "Chicago", "Houston", "Phoenix")
STORE_REGIONS = ("East", "West", "Midwest", "South", "Southwest")
PRODUCT_NAMES = ("Widget", "Gadget", "Doohickey")
PRODUCT_CATEGORIES = ("Electronics", "Accessories")
CUSTOMER_CITIES = ("New York", "Los Angeles", "Chicago", "Houston")
CUSTOMER_EMAIL_DOMAIN = "@example.com"

LabelFunction = Callable[[Column], dict[str, Column]]
"""A function that derives a dimension's descriptive columns from its id."""


def _label_at(labels: Sequence[str], index: Column) -> Column:
    return F.get(F.lit(list(labels)), index.cast("int"))


def store_labels(store_id: Column) -> dict[str, Column]:
    """Return placeholder `city`, `region` and `store_name` columns for a store."""
    location_index = F.pmod(store_id, F.lit(len(STORE_CITIES)))
    return {
        "city": _label_at(STORE_CITIES, location_index),
        "region": _label_at(STORE_REGIONS, location_index),
        "store_name": F.concat(F.lit("Store "), store_id.cast("string")),
    }


def product_labels(product_id: Column) -> dict[str, Column]:
    """Return placeholder `product_name` and `category` columns for a product."""
    return {
        "product_name": _label_by_modulo(PRODUCT_NAMES, product_id),
        "category": _label_by_modulo(PRODUCT_CATEGORIES, product_id),
    }


def customer_labels(customer_id: Column) -> dict[str, Column]:
    """Return placeholder `customer_name`, `email` and `city` columns for a customer."""
    name = F.concat(F.lit("Customer "), customer_id.cast("string"))
    return {
        "customer_name": name,
        "email": F.concat(name, F.lit(CUSTOMER_EMAIL_DOMAIN)),
        "city": _label_by_modulo(CUSTOMER_CITIES, customer_id),
    }


def _label_by_modulo(labels: Sequence[str], key: Column) -> Column:
    """Return the label at index `key % len(labels)`, or the last label if the remainder is negative or null."""
    return F.coalesce(_label_at(labels, key % len(labels)), F.lit(labels[-1]))


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build one row per calendar day from the first order date to the last, including days without orders."""
    return build_calendar_dimension(orders, "order_date")


def build_store_dimension(orders: DataFrame) -> DataFrame:
    """Build one row per distinct non-null store id in the orders."""
    stores = orders.select(F.col("store_id").cast("bigint")).distinct().dropna()
    return stores.withColumns(store_labels(F.col("store_id"))).select(
        "city", "region", "store_id", "store_name"
    )


class Scd2Dimension(ABC):
    """Base class for an SCD Type 2 dimension that tracks each key across its order dates.

    The `tracked` attribute is derived from the order column named by `measure`.
    """

    key: ClassVar[str]
    version_no: ClassVar[str]
    measure: ClassVar[str]
    tracked: ClassVar[str]
    labels: LabelFunction

    @abstractmethod
    def days(self, orders: DataFrame) -> DataFrame:
        """Aggregate orders to one row per key and `order_date`, with the aggregated measure and `order_count`."""

    @abstractmethod
    def combine(self, daily_aggregates: DataFrame) -> DataFrame:
        """Merge daily aggregates from several batches, equivalent to calling `days` on all of their orders."""

    @abstractmethod
    def changes(self, daily_aggregates: DataFrame) -> DataFrame:
        """Return the daily aggregates with the tracked attribute and a `starts_version` flag."""

    @abstractmethod
    def lookup(
        self, orders: DataFrame, **column_mapping: str
    ) -> LookupTable | PointInTimeLookup:
        """Build the dimension as a lookup optimized for joining back to the same orders.

        `column_mapping` maps each output column to its source: `version_no`, `valid_from` or the tracked attribute.
        """

    def timeline(self, daily_aggregates: DataFrame) -> DataFrame:
        """Return the daily aggregates with the tracked attribute and the version each row belongs to."""
        return assign_version_numbers(
            self.changes(daily_aggregates), [self.key], "order_date"
        )

    def versions(self, daily_aggregates: DataFrame) -> DataFrame:
        """Build the dimension from daily aggregates. Version numbers start at 1 and are unique only within a key."""
        history = build_validity_ranges(
            self.changes(daily_aggregates), [self.key], "order_date"
        )
        labels = [
            label.alias(name) for name, label in self.labels(F.col(self.key)).items()
        ]
        version_number = F.col("version_no").alias(self.version_no)
        return history.select(
            version_number,
            self.key,
            *labels,
            self.tracked,
            *VALIDITY_COLUMNS,
            "is_current"
        )

    def build(self, orders: DataFrame) -> DataFrame:
        """Build the dimension from orders."""
        return self.versions(self.days(orders))


@dataclass(frozen=True)
class ProductDimension(Scd2Dimension):
    """Product dimension with a new version whenever the daily minimum unit price changes."""

    key = "product_id"
    version_no = "product_sk"
    measure = "unit_price"
    tracked = "unit_price"

    nulls: NullRule = NullRule.RESTART
    labels: LabelFunction = product_labels

    def days(self, orders: DataFrame, *extra_aggregates: Column) -> DataFrame:
        measures = [
            F.min("unit_price").alias("unit_price"),
            F.count("*").alias("order_count"),
        ]
        return orders.groupBy(self.key, "order_date").agg(*measures, *extra_aggregates)

    def combine(self, daily_aggregates: DataFrame) -> DataFrame:
        measures = [
            F.min("unit_price").alias("unit_price"),
            F.sum("order_count").alias("order_count"),
        ]
        return daily_aggregates.groupBy(self.key, "order_date").agg(*measures)

    def changes(self, daily_aggregates: DataFrame) -> DataFrame:
        return flag_version_starts(
            daily_aggregates, [self.key], "order_date", [self.tracked], self.nulls
        )

    def lookup(self, orders: DataFrame, **column_mapping: str) -> LookupTable:
        # There are few products and prices may change daily, so use an equi-join on date instead of a range join.
        join_keys = [self.key, "order_date"]
        value_columns = [
            F.when(F.isnotnull("valid_from"), F.col(source)).alias(name)
            for name, source in column_mapping.items()
        ]
        return LookupTable(
            self.timeline(self.days(orders)).select(
                *join_keys, "order_count", *value_columns
            ),
            join_keys,
            "order_count",
        )


@dataclass(frozen=True)
class CustomerDimension(Scd2Dimension):
    """Customer dimension with a new version whenever the end-of-day loyalty tier changes.

    Returns reduce cumulative spend, so a tier can be downgraded. Orders with a null date sort before all others.
    """

    key = "customer_id"
    version_no = "customer_sk"
    measure = "total_amount"
    tracked = "tier"

    ladder: TierThresholds = LOYALTY_TIERS
    labels: LabelFunction = customer_labels

    def days(self, orders: DataFrame) -> DataFrame:
        measures = [
            exact_sum(self.measure).alias("spend"),
            F.count("*").alias("order_count"),
        ]
        return orders.groupBy(self.key, "order_date").agg(*measures)

    def combine(self, daily_aggregates: DataFrame) -> DataFrame:
        measures = [
            sum_exact_amounts("spend").alias("spend"),
            F.sum("order_count").alias("order_count"),
        ]
        return daily_aggregates.groupBy(self.key, "order_date").agg(*measures)

    def running_spend(self, daily_aggregates: DataFrame) -> DataFrame:
        """Add the end-of-day `cumulative_spend`, rounded to cents, and the corresponding `tier`."""
        cumulative_window = running_window(
            Window.partitionBy(self.key).orderBy("order_date")
        )
        running_totals = daily_aggregates.withColumn(
            "cumulative_spend", sum_exact_amounts("spend", cumulative_window)
        )
        rounded_totals = running_totals.withColumn(
            "cumulative_spend", to_money(F.col("cumulative_spend"))
        )
        return rounded_totals.withColumn(
            "tier", self.ladder.tier(F.col("cumulative_spend"))
        )

    def changes(self, daily_aggregates: DataFrame) -> DataFrame:
        return flag_version_starts(
            self.running_spend(daily_aggregates),
            [self.key],
            "order_date",
            [self.tracked],
        )

    def lookup(self, orders: DataFrame, **column_mapping: str) -> PointInTimeLookup:
        # There are many customers and tiers rarely change, so there are far fewer versions to join than daily rows.
        customer_window = Window.partitionBy(self.key).orderBy("order_date")
        unbounded_window = customer_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        daily_aggregates = self.days(orders).withColumn(
            "order_count", F.sum("order_count").over(unbounded_window)
        )
        history = build_validity_ranges(
            self.changes(daily_aggregates), [self.key], "order_date"
        )
        value_columns = [
            F.col(source).alias(name) for name, source in column_mapping.items()
        ]
        versions = history.select(
            self.key, *VALIDITY_COLUMNS, "order_count", *value_columns
        )
        return PointInTimeLookup(versions, self.key, "order_date", "order_count")


PRODUCT_DIMENSION = ProductDimension()
CUSTOMER_DIMENSION = CustomerDimension()
