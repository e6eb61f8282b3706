"""Sales reports by product, region and price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import format_month
from tillstar.functions.money import (
    AMOUNT_PARTS,
    sum_exact_amounts,
    to_exact_amount,
    exact_sum,
    subtract_exact_amounts,
    to_money,
    to_money_or_zero,
)
from tillstar.operators.calendar import materialize_with_date_ranges
from tillstar.operators.cooccurrence import count_item_pairs
from tillstar.operators.cube import cube_with_distinct
from tillstar.operators.filters import filter_rows
from tillstar.sources.scratch import materialize
from tillstar.star.dimensions import PRODUCT_DIMENSION, store_labels

# A regression on fewer days than this does not give a meaningful price elasticity.
MIN_DAYS_FOR_ELASTICITY = 3


def _region() -> Column:
    return store_labels(F.col("store_id"))["region"].alias("region")


def build_sales_cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers, units and revenue by region, category and month, with all subtotals.

    The `rolled_up` bitmask distinguishes subtotals from real nulls: 4 for region, 2 for category and 1 for month.
    """
    category = PRODUCT_DIMENSION.labels(F.col("product_id"))["category"]
    sales = PRODUCT_DIMENSION.lookup(orders, product_sk="version_no").add_to(orders)
    cube_input = sales.select(
        _region(),
        F.when(F.isnotnull("product_sk"), category).alias("category"),
        F.trunc("order_date", "month").alias("month"),
        "customer_id",
        F.lit(1).alias("order_count"),
        F.coalesce("quantity", F.lit(0)).alias("units"),
        *[
            to_exact_amount(F.col("total_amount"))[part].alias(part)
            for part in AMOUNT_PARTS
        ],
    )
    cube = cube_with_distinct(
        cube_input,
        ["region", "category", "month"],
        "customer_id",
        ["order_count", "units", *AMOUNT_PARTS],
    )
    return cube.select(
        "rolled_up",
        "region",
        "category",
        format_month(F.col("month")).alias("month"),
        "order_count",
        F.col("distinct_ids").alias("customers"),
        "units",
        to_money_or_zero(F.struct(*AMOUNT_PARTS)).alias("revenue"),
    )


def find_best_sellers(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue for each region and month, with their current price."""
    has_amount = F.col("total_amount").isNotNull()
    daily_sales = materialize(
        orders.groupBy("product_id", "order_date", _region()).agg(
            F.min("unit_price").alias("unit_price"),
            F.count("*").alias("order_count"),
            exact_sum("total_amount").alias("amount"),
            F.sum(F.when(has_amount, F.col("quantity"))).alias("units"),
        )
    )
    monthly_sales = (
        daily_sales.dropna(subset=["region", "order_date", "units"])
        .groupBy(
            "region", format_month(F.col("order_date")).alias("month"), "product_id"
        )
        .agg(
            to_money(sum_exact_amounts("amount")).alias("revenue"),
            F.sum("units").alias("units"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("region", "month").orderBy(F.desc("revenue"), "product_id")
    )
    top_products = monthly_sales.withColumn("rank_no", rank).filter(
        F.col("rank_no") <= top_n
    )
    current_versions = PRODUCT_DIMENSION.versions(
        PRODUCT_DIMENSION.combine(daily_sales)
    ).filter(F.col("is_current") == 1)
    current_prices = current_versions.select(
        "product_id", F.col("unit_price").alias("current_price")
    )
    with_prices = top_products.join(current_prices, "product_id", "left")
    return with_prices.select(
        "region", "month", "rank_no", "product_id", "revenue", "units", "current_price"
    )


def compute_sales_per_price_version(orders: DataFrame) -> DataFrame:
    """Aggregate sales per dated price version, with units per day for both that version and the previous one.

    `price_premium` is the amount paid above the version's price. An open version runs through the last order date.
    """
    totals = PRODUCT_DIMENSION.days(
        orders,
        F.sum("quantity").alias("units"),
        F.sum(F.when(F.col("unit_price").isNotNull(), F.col("quantity"))).alias(
            "priced_units"
        ),
        exact_sum("total_amount").alias("amount"),
    )
    daily_sales, date_range = materialize_with_date_ranges(totals, "order_date")
    versions = (
        PRODUCT_DIMENSION.timeline(daily_sales)
        .filter(F.col("valid_from").isNotNull())
        .groupBy(
            "product_id",
            F.col("version_no").alias("product_sk"),
            "unit_price",
            "valid_from",
        )
        .agg(
            *[F.sum(name).alias(name) for name in ("units", "priced_units")],
            sum_exact_amounts("amount").alias("amount"),
        )
        .fillna({"units": 0})
    )
    version_window = Window.partitionBy("product_id").orderBy("valid_from")
    valid_days = F.datediff(
        F.coalesce(
            F.lead("valid_from").over(version_window), F.date_add(date_range.last, 1)
        ),
        "valid_from",
    )
    with_daily_rates = versions.withColumns(
        {"valid_days": valid_days, "units_per_day": F.col("units") / valid_days}
    )
    revenue_at_version_price = to_exact_amount(
        F.col("priced_units") * F.col("unit_price")
    )
    return with_daily_rates.select(
        "product_id",
        "product_sk",
        "unit_price",
        "valid_days",
        "units",
        to_money_or_zero(F.col("amount")).alias("revenue"),
        to_money_or_zero(
            subtract_exact_amounts(F.col("amount"), revenue_at_version_price)
        ).alias("price_premium"),
        "units_per_day",
        F.lag("unit_price").over(version_window).alias("previous_price"),
        F.lag("units_per_day").over(version_window).alias("previous_units_per_day"),
    )


def compute_price_elasticities(orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(daily units) on ln(daily price) per product. The slope is `elasticity`."""
    sales = filter_rows(
        orders,
        F.isnotnull("order_date") & (F.col("quantity") > 0) & (F.col("unit_price") > 0),
    )
    daily_sales = PRODUCT_DIMENSION.days(sales, F.sum("quantity").alias("units"))
    log_price = F.log("unit_price")
    log_units = F.log("units")
    can_fit = (F.count("*") >= MIN_DAYS_FOR_ELASTICITY) & (
        F.min("unit_price") < F.max("unit_price")
    )
    return daily_sales.groupBy("product_id").agg(
        F.count("*").alias("day_count"),
        F.when(can_fit, F.round(F.regr_slope(log_units, log_price), 6)).alias(
            "elasticity"
        ),
        F.when(can_fit, F.round(F.regr_intercept(log_units, log_price), 6)).alias(
            "intercept"
        ),
    )


def compute_product_affinity(orders: DataFrame) -> DataFrame:
    """Find product pairs that share a basket and compute their `lift` (observed over expected co-occurrence).

    A basket is the set of products that one customer bought on one day. The quality gate limits the product id
    range, which bounds both basket size and the number of pairs regardless of how many orders a customer has.
    """
    purchases = filter_rows(
        orders,
        F.isnotnull("customer_id")
        & F.isnotnull("order_date")
        & (F.col("quantity") > 0),
    )
    pairs = count_item_pairs(purchases, ["customer_id", "order_date"], "product_id")
    lift = (
        F.col("with_both").cast("double")
        * F.col("all_groups")
        / (F.col("with_a").cast("double") * F.col("with_b"))
    )
    scored_pairs = pairs.select(
        "item_a", "item_b", "with_both", "with_a", "with_b", lift
    )
    return scored_pairs.toDF(
        "product_a", "product_b", "both_baskets", "a_baskets", "b_baskets", "lift"
    )
