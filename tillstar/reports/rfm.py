"""Recency, frequency and monetary (RFM) scoring: a finer customer segmentation than the loyalty tiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import exact_sum, to_money
from tillstar.operators.calendar import materialize_with_date_ranges
from tillstar.operators.filters import drop_null_rows
from tillstar.operators.ranks import compute_value_ranks

RFM_METRICS = ("recency_days", "frequency", "spend")


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute days since last order, order count and spend per customer, from orders with a date and an amount."""
    totals = (
        drop_null_rows(orders, "customer_id", "order_date", "total_amount")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("frequency"),
            to_money(exact_sum("total_amount")).alias("spend"),
        )
    )
    customer_totals, date_range = materialize_with_date_ranges(totals, "last_order")
    recency_days = F.datediff(date_range.last, "last_order").alias("recency_days")
    return customer_totals.select("customer_id", recency_days, "frequency", "spend")


def with_rfm_scores(rfm_metrics: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Add `r_score`, `f_score` and `m_score`: 1 + floor(num_buckets * fraction of customers ranked strictly lower).

    Exact ranks determine the lower bound of each bucket. These few boundaries are collected and applied as literals,
    which avoids both a single-partition sort and a join of customers to their ranks.
    """
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend"),
    }
    unpivoted = rfm_metrics.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "score", "merit"
    )
    bucket_conditions = [
        num_buckets * F.col("below") >= bucket * F.col("group_rows")
        for bucket in range(1, num_buckets)
    ]
    lower_bounds = F.array(
        [F.min(F.when(condition, F.col("merit"))) for condition in bucket_conditions]
    )
    boundaries = dict(
        compute_value_ranks(unpivoted, ["score"], "merit")
        .groupBy("score")
        .agg(lower_bounds)
        .take(len(score_inputs))
    )

    scores = {}
    for name, metric in score_inputs.items():
        bounds_met = [
            (metric >= bound).cast("int")
            for bound in boundaries.get(name, [])
            if bound is not None
        ]
        scores[name] = sum(bounds_met, F.lit(1))
    return rfm_metrics.withColumns(scores)
