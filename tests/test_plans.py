"""Tests for query plan properties that cannot be observed in results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import LARGE_DATA_CONF
from tests.support import day, get_physical_plan, raw_orders
from tillstar.functions.money import AMOUNT_PARTS
from tillstar.operators.filters import drop_null_rows
from tillstar.plans import inputs
from tillstar.plans.customers import queries as customers
from tillstar.plans.quality import queries as quality
from tillstar.plans.reports import queries as reports
from tillstar.plans.star import queries as star
from tillstar.sources import scratch
from tillstar.sources.tables import is_clustered
from tillstar.star.dimensions import CUSTOMER_DIMENSION, PRODUCT_DIMENSION
from tillstar.star.facts import VersionResolver
from tillstar.star.orders import get_accepted_orders


def steps(df, node_name: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) {node_name}\b", get_physical_plan(df), re.MULTILINE)
    )


def test_dimension_prunes_columns_and_pushes_down_quality_filters(spark, odd_dir):
    plan = get_physical_plan(star.dim_store(spark, odd_dir))
    assert (
        "ReadSchema: struct<order_id:string,customer_id:string,product_id:string,store_id:string>"
        in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(order_id\)", plan)


@pytest.mark.parametrize("query", [star.dim_product, star.dim_customer])
def test_scd2_windows_share_one_shuffle_and_one_sort(spark, odd_dir, query):
    dimension_df = query(spark, odd_dir)
    assert [
        steps(dimension_df, node_name) for node_name in ("Scan", "Exchange", "Sort")
    ] == [1, 2, 1]


@pytest.mark.parametrize(
    ("query", "totals"),
    [
        (star.dim_customer, 1),
        (star.customer_running_spend, 1),
        (reports.store_daily_trend, 2),
    ],
)
def test_running_amount_totals_are_computed_once(spark, odd_dir, query, totals):
    window_sums = re.findall(
        r"\bsum\([^()]*\) windowspecdefinition",
        get_physical_plan(query(spark, odd_dir)),
    )
    assert len(window_sums) == totals * len(AMOUNT_PARTS)


def test_dq_summary_uses_single_scan(spark, odd_dir):
    assert steps(quality.dq_summary(spark, odd_dir), "Scan") == 1


def test_facts_are_not_shuffled_when_dimensions_are_small(spark, odd_dir):
    assert steps(star.fact_sales(spark, odd_dir), "Exchange") == 0


def test_long_price_histories_do_not_repeat_the_customer_join(
    spark, configure, monkeypatch
):
    configure(LARGE_DATA_CONF)
    daily_prices = [
        {"order_date": str(day(day_number)), "unit_price": str(day_number)}
        for day_number in range(1, 401)
    ]
    orders_df = get_accepted_orders(raw_orders(spark, *daily_prices))
    resolver = VersionResolver(
        PRODUCT_DIMENSION.build(orders_df), CUSTOMER_DIMENSION.build(orders_df)
    )
    plans = []
    original_materialize = scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    facts_df = resolver.add_to(orders_df)
    assert plans and not any("customer_id" in plan and "Join" in plan for plan in plans)
    assert (
        len(re.findall(r"Right keys.*_entry_customer_id", get_physical_plan(facts_df)))
        == 1
    )
    assert all(fact.product_sk == fact.unit_price for fact in facts_df.collect())


@pytest.mark.parametrize("query", [customers.history_repair, reports.product_affinity])
def test_history_repair_and_product_affinity_use_no_python_udfs(spark, odd_dir, query):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(query(spark, odd_dir))
    )


def test_filter_on_parsed_column_parses_once(spark, odd_dir):
    dates_df = inputs.orders(spark, odd_dir).select("order_date")
    assert get_physical_plan(drop_null_rows(dates_df, "order_date")).count("RLIKE") == 1


def test_is_clustered_requires_rows_grouped_by_partition_column(spark):
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    df = spark.range(100 * num_partitions, numPartitions=num_partitions)
    clustered_df = df.withColumn("folder", F.floor(F.col("id") / 30))
    assert is_clustered(clustered_df, ["folder"])
    assert not is_clustered(df.withColumn("folder", F.col("id") % 30), ["folder"])
