"""Test approximate aggregations and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_multiset, day, fetch_sql_rows
from tillstar.plans.quality import queries as quality
from tillstar.plans.reports import queries as reports
from tillstar.reports.stores import active_customers, estimate_amount_quantiles
from tillstar.schemas import ID_COLUMNS, ORDER_COLUMNS


@pytest.fixture(params=["usual", "odd"])
def data_dir(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_distinct_ids_per_period(spark, data_dir):
    ids_by_group = defaultdict(list)
    for landing_date, *ids in fetch_sql_rows(
        data_dir,
        "landed_rows",
        f"SELECT landing_date, {', '.join(ID_COLUMNS)} FROM result",
    ):
        for period, (column, value) in product(
            [str(landing_date), f"{landing_date:%Y-%m}", "all"], zip(ID_COLUMNS, ids)
        ):
            ids_by_group[period, column] += [value] if value else []
    actual = quality.approx_key_profile(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(values)) for key, values in ids_by_group.items()],
    )
    assert all(
        is_close(row.distinct_estimate, len(set(ids_by_group[row[:2]])))
        for row in actual
    )


def test_approx_hot_keys(spark, data_dir):
    rows = fetch_sql_rows(
        data_dir, "landed_rows", f"SELECT {', '.join(ID_COLUMNS)} FROM result"
    )
    exact_counts = Counter(
        key for row in rows for key in zip(ID_COLUMNS, row) if key[1]
    )
    estimates = {
        row[:2]: row.row_estimate
        for row in quality.approx_hot_keys(spark, data_dir).collect()
    }
    tolerance = 0.005 * len(rows)
    assert {
        key for key, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(estimates)
    assert all(
        exact_counts[key] >= tolerance
        and abs(estimate - exact_counts[key]) <= tolerance
        for key, estimate in estimates.items()
    )


def test_approx_active_customers_over_trailing_four_weeks(spark, data_dir):
    orders = fetch_sql_rows(
        data_dir, "typed_orders", "SELECT order_date, store_id, customer_id FROM result"
    )
    max_order_date = max(order[0] for order in orders if order[0])
    customers_by_window = defaultdict(list)
    for order_date, store_id, customer_id in (
        order for order in orders if None not in order
    ):
        for day_offset in range(min(27, (max_order_date - order_date).days) + 1):
            customers_by_window[store_id, order_date + timedelta(day_offset)].append(
                customer_id
            )
    actual = reports.approx_active_customers(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(customers)) for key, customers in customers_by_window.items()],
    )
    assert all(
        is_close(row.active_customers, len(set(customers_by_window[row[:2]])))
        for row in actual
    )


def test_approx_amount_quantiles(spark, data_dir):
    outer_query = "SELECT store_id, month, list_sort(list(total_amount)) FROM result WHERE amount NOTNULL GROUP BY ALL"
    amounts_by_group = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, "typed_rows", outer_query)
        if None not in row
    }
    actual = reports.approx_amount_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(amounts)) for key, amounts in amounts_by_group.items()],
    )
    for row, (name, quantile) in product(
        actual, {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    ):
        amounts = amounts_by_group[row[:2]]
        assert row[name] in amounts
        assert bisect_left(amounts, row[name]) <= (quantile + 0.005) * len(amounts)
        assert bisect_right(amounts, row[name]) >= (quantile - 0.005) * len(amounts)


def test_estimates_stay_accurate_beyond_sketch_capacity(spark):
    num_rows = 300_000
    row_id = F.col("id").cast("int")
    orders_df = spark.range(num_rows).select(
        F.lit(1).alias("store_id"),
        row_id.alias("customer_id"),
        F.date_add(F.lit(day(1)), row_id % 30).alias("order_date"),
        row_id.cast("double").alias("total_amount"),
    )
    assert all(
        is_close(row.active_customers, row.window_orders)
        for row in active_customers(orders_df).collect()
    )
    quantiles = estimate_amount_quantiles(orders_df).select("p50", "p90", "p99").first()
    assert list(quantiles) == pytest.approx(
        [0.5 * num_rows, 0.9 * num_rows, 0.99 * num_rows], abs=0.005 * num_rows
    )


def test_inspection_sample_has_up_to_five_source_rows_per_day_and_dq_status(
    spark, data_dir
):
    columns = ["landing_date", "dq_failed", *ORDER_COLUMNS]
    rows = fetch_sql_rows(
        data_dir, "gated_orders", f"SELECT {', '.join(columns)} FROM result"
    )
    group_sizes = Counter(row[:2] for row in rows)
    sample = quality.inspection_sample(spark, data_dir).collect()
    expected_ranks = [
        (*group, i + 1, size)
        for group, size in group_sizes.items()
        for i in range(min(size, 5))
    ]
    assert_same_rows([row[:4] for row in sample], expected_ranks)
    assert to_multiset(
        [row[name] for name in columns] for row in sample
    ) <= to_multiset(rows)
