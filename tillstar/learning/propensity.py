"""Propensity model that predicts which customers will reach the top loyalty tier within a few weeks."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import (
    sum_exact_amounts,
    to_exact_amount,
    to_money,
    to_money_or_zero,
)
from tillstar.functions.tiers import LOYALTY_TIERS
from tillstar.learning.training import fit_and_save, log_feature
from tillstar.operators.filters import filter_rows
from tillstar.sources.scratch import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 28
GOLD_SPEND_THRESHOLD = LOYALTY_TIERS.thresholds[-1]

# Half-life of the exponential decay used for a customer's recency-weighted order count.
PACE_HALF_LIFE_DAYS = 14
REG_PARAM = 0.003


def predict_gold(
    orders: DataFrame, cutoff: Column, model_path: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the `probability` that each customer below Gold at the cutoff is Gold `horizon_days` later.

    Train and save a logistic regression on a snapshot taken one horizon earlier, whose labels are known by the
    cutoff. Orders dated after the cutoff are used only for `reached_gold`, the evaluation label. If the order history
    is too short, the training horizon is halved repeatedly until training data is available. If no customer below
    Gold had ordered even one day before the cutoff, no model is trained: a warning is logged and the probability
    falls back to spend as a fraction of the Gold threshold.
    """
    model = _train_model(orders, cutoff, model_path, horizon_days)
    candidates = build_customer_snapshot(orders, cutoff, horizon_days)
    if model:
        scored = with_probability(candidates, model)
    else:
        scored = candidates.withColumn(
            "probability",
            F.greatest(F.col("spend_so_far") / GOLD_SPEND_THRESHOLD, F.lit(0.0)),
        )
    return scored.select("customer_id", "spend_so_far", "reached_gold", "probability")


def _train_model(
    orders: DataFrame, cutoff: Column, model_path: str, horizon_days: int
) -> PipelineModel | None:
    estimator = LogisticRegression(
        family="binomial", regParam=REG_PARAM, probabilityCol="probabilities"
    )
    for training_horizon in (
        horizon_days >> shift for shift in range(horizon_days.bit_length())
    ):
        snapshot = materialize(
            build_customer_snapshot(
                orders, F.date_sub(cutoff, training_horizon), training_horizon
            )
        )
        training_df = _with_features(snapshot).withColumn(
            "label", F.col("reached_gold").cast("double")
        )
        if model := fit_and_save([estimator], training_df, "customer_id", model_path):
            if training_horizon < horizon_days:
                log.warning(
                    "the orders are too recent for a horizon of %d days; learned from %d",
                    horizon_days,
                    training_horizon,
                )
            return model
    log.warning(
        "no outcome was known by the cutoff, so there is no model; the share of the way to Gold stands in"
    )
    return None


def build_customer_snapshot(
    orders: DataFrame, as_of: Column, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return point-in-time metrics for customers below Gold on `as_of`, and whether each was Gold a horizon later."""
    age_days = F.datediff(as_of, "order_date")
    amount = to_exact_amount(F.col("total_amount"))

    def mask_future(value: Column) -> Column:
        return F.when(age_days >= 0, value)

    # Whole-number weights sum exactly in any order, which keeps the features independent of partitioning.
    weight = F.rint(1e6 * F.pow(0.5, age_days / PACE_HALF_LIFE_DAYS))
    customers = (
        filter_rows(
            orders,
            F.isnotnull("customer_id")
            & F.isnotnull("total_amount")
            & (age_days >= -horizon_days),
        )
        .groupBy("customer_id")
        .agg(
            to_money(sum_exact_amounts(mask_future(amount))).alias("spend_so_far"),
            F.count(mask_future(age_days)).alias("orders"),
            (F.sum(mask_future(weight)) / 1e6).alias("recent_orders"),
            F.min(mask_future(age_days)).alias("days_since_last"),
            F.max(mask_future(age_days)).alias("days_since_first"),
            (to_money_or_zero(sum_exact_amounts(amount)) >= GOLD_SPEND_THRESHOLD).alias(
                "reached_gold"
            ),
        )
    )
    return customers.filter(F.col("spend_so_far") < GOLD_SPEND_THRESHOLD)


def with_probability(customers: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the `probability` predicted by a trained model to the output of `build_customer_snapshot`."""
    scored = model.transform(_with_features(customers))
    return scored.select(
        *customers.columns, vector_to_array("probabilities")[1].alias("probability")
    )


def _with_features(customers: DataFrame) -> DataFrame:
    spend = F.col("spend_so_far")
    order_count = F.col("orders")
    avg_order_interval = (
        F.col("days_since_first") - F.col("days_since_last") + PACE_HALF_LIFE_DAYS
    ) / order_count
    raw_features = [
        GOLD_SPEND_THRESHOLD - spend,
        spend / order_count,
        order_count,
        F.col("recent_orders"),
        F.col("days_since_first"),
        F.col("days_since_last") / avg_order_interval,
    ]
    gold_progress = F.greatest(spend / GOLD_SPEND_THRESHOLD, F.lit(0.0))
    return customers.withColumn(
        "features",
        array_to_vector(F.array(gold_progress, *map(log_feature, raw_features))),
    )
