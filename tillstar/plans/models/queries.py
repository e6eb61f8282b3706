"""Segmentation, predictions, anomaly scores and rule suggestions from models trained on the orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.learning import anomalies, demand, propensity, rule_suggestions, segments
from tillstar.plans import inputs
from tillstar.reports.rfm import compute_rfm_metrics
from tillstar.schemas import ORDER_COLUMNS
from tillstar.sources.scratch import scratch_folder

FORECAST_DAYS = 14


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments and return each customer's RFM metrics and segment."""
    rfm_df = compute_rfm_metrics(inputs.orders(spark, data_dir))
    return segments.fit_segments(rfm_df, f"{scratch_folder(spark, 'segments')}/model")


def gold_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold propensity and actual outcome for customers below Gold four weeks before the last landing date."""
    cutoff = F.date_sub(
        inputs.get_last_landing_date(spark, data_dir), propensity.HORIZON_DAYS
    )
    return propensity.predict_gold(
        inputs.orders(spark, data_dir), cutoff, f"{scratch_folder(spark, 'gold')}/model"
    )


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last two weeks, returning each store's forecast and actual daily orders."""
    cutoff = F.date_sub(inputs.get_last_landing_date(spark, data_dir), FORECAST_DAYS)
    return demand.forecast_orders(inputs.orders(spark, data_dir), cutoff, FORECAST_DAYS)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each accepted order's deviation from its product and customer baselines, with the reason."""
    orders_df = inputs.orders(spark, data_dir).drop(
        "product_name", "category", "channel"
    )
    model_path = scratch_folder(spark, "habits")
    anomalies.fit_baselines(orders_df, model_path)
    return anomalies.score_orders(orders_df, model_path)


def dq_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest data quality rules from earlier deliveries and evaluate each against the last week's deliveries."""
    return rule_suggestions.suggest_rules(
        *inputs.split_earlier_and_recent(spark, data_dir), ORDER_COLUMNS
    ).rules
