"""Tests for the ML models, evaluated on held-out orders."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, raw_orders, fetch_sql_rows, table
from tillstar.learning.anomalies import fit_baselines, score_orders
from tillstar.learning.demand import forecast_orders
from tillstar.learning.propensity import predict_gold
from tillstar.learning.rule_suggestions import as_rules, suggest_rules
from tillstar.learning.segments import assign_segments, fit_segments
from tillstar.learning.training import log_feature
from tillstar.operators.rules import flag_violations
from tillstar.plans import inputs
from tillstar.plans.models import queries
from tillstar.reports.rfm import RFM_METRICS, compute_rfm_metrics
from tillstar.star.orders import get_accepted_orders


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def get_cutoff_date(data_dir: str, holdout_days: int):
    ((max_date,),) = fetch_sql_rows(
        data_dir, "landed_rows", "SELECT max(landing_date) FROM result"
    )
    return F.lit(max_date - timedelta(holdout_days))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, data_root, size):
    customers_pdf = queries.customer_segments(spark, str(data_root / size)).toPandas()
    log_metrics = np.log1p(customers_pdf[list(RFM_METRICS)].clip(lower=0))
    features = (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)
    centroids = features.groupby(customers_pdf["segment"]).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[customers_pdf.index, customers_pdf["segment"]].sum()
        <= 0.35 * (features**2).sum().sum()
    )
    assert (squared_distances.argmin(axis=1) == customers_pdf["segment"]).mean() >= 0.95


def test_segments_are_deterministic_and_reproduced_by_saved_model(
    spark, tmp_path, odd_dir
):
    metrics_df = compute_rfm_metrics(inputs.orders(spark, odd_dir))
    segments = fit_segments(metrics_df, f"{tmp_path}/first").collect()
    assert_same_rows(
        fit_segments(metrics_df.repartition(3), f"{tmp_path}/second"), segments
    )
    assert_same_rows(
        assign_segments(metrics_df, PipelineModel.load(f"{tmp_path}/first")), segments
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_gold_propensity_beats_spend_and_base_rate_baselines(spark, data_root, size):
    customers_pdf = queries.gold_propensity(spark, str(data_root / size)).toPandas()
    probabilities = customers_pdf["probability"]
    labels = customers_pdf["reached_gold"]
    assert probabilities.between(0, 1).all()
    assert area_under_roc(probabilities, labels) > area_under_roc(
        customers_pdf["spend_so_far"], labels
    )
    assert ((probabilities - labels) ** 2).mean() <= 0.9 * labels.var(ddof=0)


def test_gold_propensity_does_not_leak_future_data(spark, tmp_path, data_root):
    data_dir = str(data_root / "sf0.001")
    orders_df = inputs.orders(spark, data_dir)
    cutoff = get_cutoff_date(data_dir, 28)
    with_future_df = predict_gold(orders_df, cutoff, f"{tmp_path}/first")
    without_future_df = predict_gold(
        orders_df.where(F.col("order_date") <= cutoff), cutoff, f"{tmp_path}/second"
    )
    actual, expected = (
        dict(df.select("customer_id", "probability").collect())
        for df in (with_future_df, without_future_df)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_gold_propensity_trains_on_short_history_and_logs_missing_history(
    spark, tmp_path, caplog
):
    overrides = [{"customer_id": str(i), "unit_price": str(20 * i)} for i in range(20)]
    orders_df = get_accepted_orders(
        raw_orders(
            spark,
            *overrides,
            *[row | {"order_date": "2024-01-04"} for row in overrides],
        )
    )
    predict_gold(orders_df, F.lit(day(9)), f"{tmp_path}/short")
    assert "learned from 7" in caplog.text and PipelineModel.load(f"{tmp_path}/short")
    predict_gold(orders_df, F.lit(day(1)), f"{tmp_path}/none")
    assert "there is no model" in caplog.text


def test_log_feature_preserves_order_of_extreme_values(spark):
    features = (
        spark.range(1)
        .select([log_feature(F.lit(value)) for value in (-5.0, 1e19, 1e300, np.inf)])
        .first()
    )
    assert list(features) == pytest.approx(
        np.log1p([0, 1e19, 1e300, np.finfo(float).max])
    )


def test_models_handle_infinite_spend(spark, tmp_path, odd_orders):
    extreme_orders = [
        {"customer_id": "90", "unit_price": "1e308"},
        {"customer_id": "91", "unit_price": "-1e308"},
    ]
    orders_df = get_accepted_orders(
        odd_orders.union(raw_orders(spark, *extreme_orders))
    )
    segments = fit_segments(
        compute_rfm_metrics(orders_df), f"{tmp_path}/segments"
    ).collect()
    assert {row.segment for row in segments} == {0, 1, 2, 3, 4}
    predictions_df = predict_gold(
        orders_df, F.lit(day(30)), f"{tmp_path}/gold", horizon_days=10
    )
    assert 0 <= predictions_df.where("customer_id = 91").first().probability <= 1


@pytest.mark.parametrize(
    ("size", "share_of_baseline"), [("sf0.01", 1.0), ("sf0.1", 0.8)]
)
def test_demand_forecast_beats_four_week_mean_baseline(
    spark, data_root, size, share_of_baseline
):
    data_dir = str(data_root / size)
    age_days = F.datediff(get_cutoff_date(data_dir, 14), "order_date")
    recent_counts = dict(
        inputs.orders(spark, data_dir)
        .where(age_days.between(0, 27))
        .groupBy("store_id")
        .count()
        .collect()
    )
    forecast = queries.store_demand_forecast(spark, data_dir).collect()
    abs_error = sum(abs(row.actual_orders - row.forecast_orders) for row in forecast)
    assert abs_error < share_of_baseline * sum(
        abs(row.actual_orders - recent_counts.get(row.store_id, 0) / 28)
        for row in forecast
    )


def test_demand_forecast_does_not_leak_future_data(spark, odd_dir):
    orders_df = inputs.orders(spark, odd_dir)
    cutoff = get_cutoff_date(odd_dir, 14)
    forecast = forecast_orders(orders_df, cutoff).drop("actual_orders").collect()
    assert len(forecast) == 14 * len({row.store_id for row in forecast})
    assert all(0 <= row.forecast_orders < np.inf for row in forecast)
    without_future_df = forecast_orders(
        orders_df.where(F.col("order_date") <= cutoff), cutoff
    )
    assert_same_rows(without_future_df.drop("actual_orders"), forecast)


def test_anomaly_scores_flag_injected_anomalies_with_reasons(spark, tmp_path):
    baseline_orders = [
        {"quantity": str(1 + i % 3), "unit_price": str(10 + i % 2)}
        for i in range(3_000)
    ]
    fit_baselines(
        get_accepted_orders(raw_orders(spark, *baseline_orders)), str(tmp_path)
    )
    new_orders_df = raw_orders(
        spark,
        {"order_id": "usual"},
        {
            "order_id": "unreadable",
            "quantity": "two",
            "unit_price": None,
            "store_id": "WEB",
        },
        {
            "order_id": "no past",
            "customer_id": "2",
            "product_id": "8",
            "quantity": "500",
        },
        {"order_id": "slipped point", "customer_id": "2", "unit_price": "1000"},
        {"order_id": "bulk", "customer_id": "2", "quantity": "500"},
        {"order_id": "least of 32 bits", "customer_id": "2", "quantity": "-2147483648"},
        {"order_id": "far from home", "product_id": "8", "store_id": "9"},
        {"order_id": "as far from home", "product_id": "8", "store_id": "4097"},
    )
    scored_rows = score_orders(
        get_accepted_orders(new_orders_df), str(tmp_path)
    ).collect()
    assert len(scored_rows) == 8
    assert (
        len({row.anomaly_score for row in scored_rows if "home" in row.order_id}) == 1
    )
    assert {row.order_id: row.main_reason for row in scored_rows if row.is_unusual} == {
        "slipped point": "price_for_product",
        "bulk": "quantity_for_product",
        "least of 32 bits": "quantity_for_product",
        "far from home": "store_for_customer",
        "as far from home": "store_for_customer",
    }


def test_anomaly_scores_detect_price_outliers_in_landing_data(spark, data_root):
    orders_pdf = queries.order_anomaly_scores(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    is_price_outlier = orders_pdf["unit_price"] > 50 * orders_pdf.groupby("product_id")[
        "unit_price"
    ].transform("median")
    assert area_under_roc(orders_pdf["anomaly_score"], is_price_outlier) > 0.99
    assert orders_pdf["is_unusual"].mean() < 0.02


def test_suggested_rules_fit_historical_data_and_detect_drift(spark):
    def create_sample_df(ids, size_fn):
        sizes = [size_fn(row_id) for row_id in ids]
        rows = [
            (f"{n:05}", ["it's", "b", "c", "d"][n % 4], str(n % 2), s, None)
            for n, s in zip(ids, sizes)
        ]
        return table(
            spark, rows, "id string, town string, zone string, size string, note string"
        )

    history_df = create_sample_df(range(1_000), lambda row_id: str(row_id % 100))
    recent_df = create_sample_df(range(1_000, 1_200), str)
    suggestions_df = suggest_rules(history_df, recent_df, history_df.columns).rules
    confirmed_by_rule = {
        (row.column_name, row.kind, row.depends_on): row.confirmed
        for row in suggestions_df.collect()
    }
    assert (
        confirmed_by_rule["id", "unique", None]
        and confirmed_by_rule["id", "format", None]
    )
    assert (
        confirmed_by_rule["town", "domain", None]
        and confirmed_by_rule["zone", "dependency", "town"]
    )
    assert not confirmed_by_rule["size", "range", None]
    assert not {
        ("note", "present", None),
        ("town", "unique", None),
        ("town", "dependency", "zone"),
    } & set(confirmed_by_rule)

    input_df = table(
        spark,
        [("00001", "it's", "0", "5", None), ("1", "b", "1", "5", None)],
        history_df.schema,
    )
    assert_same_rows(
        flag_violations(input_df, as_rules(suggestions_df)).select("reasons"),
        [(None,), ("id_format",)],
    )


def test_suggests_high_cardinality_domains_and_lists_skipped_dependencies(spark):
    columns = {
        "product": F.col("id") % 500 + 1,
        "article": F.col("id") % 3_000,
        "serial": F.col("id"),
    }
    history_df = spark.range(12_000).select(
        [expr.cast("string").alias(name) for name, expr in columns.items()]
    )
    invalid_df = table(spark, [("007", "0", "0")] * 5, history_df.schema)
    suggestions = suggest_rules(history_df.union(invalid_df), history_df, list(columns))
    rules = {
        (row.column_name, row.kind, row.depends_on): row
        for row in suggestions.rules.collect()
    }

    product_rule = rules["product", "domain", None]
    article_rule = rules["article", "domain", None]
    assert (
        product_rule.choices,
        article_rule.choices,
        article_rule.condition,
        article_rule.confirmed,
    ) == (500, 3_000, None, True)
    assert_same_rows(
        history_df.union(invalid_df).where(f"NOT ({product_rule.condition})"),
        invalid_df,
    )
    allowed_values_df = suggestions.choices.where(
        "column_name = 'article' AND kind = 'domain'"
    )
    assert_same_rows(
        allowed_values_df.select("value"), history_df.select("article").distinct()
    )
    assert ("serial", "domain", None) not in rules
    assert (
        rules["product", "untried_dependency", "serial"].not_tried
        == "the determining column hardly repeats"
    )
