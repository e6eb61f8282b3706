"""Sales, store and loyalty reports on the accepted orders."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import inputs
from tillstar.reports import loyalty, rfm, sales, stores


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers, units and revenue by region, category and month, with all subtotals."""
    return sales.build_sales_cube(inputs.orders(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each region and month."""
    return sales.find_best_sellers(inputs.orders(spark, data_dir))


def price_version_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per price version and compare its daily sales rate with the previous version's."""
    return sales.compute_sales_per_price_version(inputs.orders(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from its daily units and daily price."""
    return sales.compute_price_elasticities(inputs.orders(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products bought by the same customer on the same day, with their lift."""
    return sales.compute_product_affinity(inputs.orders(spark, data_dir))


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's revenue per calendar day, with trailing-week, month-to-date and prior-week figures."""
    return stores.compute_daily_trend(inputs.orders(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's distinct customers over a trailing 28-day window."""
    return stores.active_customers(inputs.orders(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount quantiles per store and month, for monitoring drift and setting range rules."""
    return stores.estimate_amount_quantiles(inputs.orders(spark, data_dir))


def revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's tier at order time and current tier."""
    return loyalty.compute_tier_revenue(inputs.orders(spark, data_dir))


def tier_population_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in, entering and leaving each tier per calendar day."""
    return loyalty.compute_tier_population(inputs.orders(spark, data_dir))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly tier upgrades and downgrades, with the time each transition took."""
    return loyalty.compute_tier_transitions(inputs.orders(spark, data_dir))


def customer_month_end_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build month-end snapshots of each customer's tier and cumulative spend."""
    return loyalty.build_month_end_snapshots(inputs.orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat buyers and Gold customers in each subsequent week, by first-order week cohort."""
    return loyalty.build_weekly_cohorts(inputs.orders(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return rfm.with_rfm_scores(rfm.compute_rfm_metrics(inputs.orders(spark, data_dir)))
