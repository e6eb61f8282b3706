"""Tests for dimension and fact tables built with non-default settings."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from tests.support import assert_same_rows, day, raw_orders
from tillstar.functions.tiers import TierThresholds
from tillstar.operators.history import NullRule
from tillstar.star.dimensions import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    CustomerDimension,
    ProductDimension,
)
from tillstar.star.facts import FACT_COLUMNS, VersionResolver, build_sales_fact
from tillstar.star.orders import get_accepted_orders

TWO_TIERS = TierThresholds(("Basic", "Plus"), (250,))


@pytest.mark.parametrize("rule", NullRule)
def test_fact_versions_match_point_in_time_dimension_lookup(odd_orders, rule):
    orders_df = get_accepted_orders(odd_orders)
    product_dim = ProductDimension(nulls=rule)
    customer_dim = CustomerDimension(ladder=TWO_TIERS)
    expected_df = VersionResolver(
        product_dim.build(orders_df), customer_dim.build(orders_df)
    ).add_to(orders_df)
    assert_same_rows(
        build_sales_fact(orders_df, product_dim, customer_dim),
        expected_df.select(*FACT_COLUMNS),
    )


@pytest.mark.parametrize(
    "dimension",
    [PRODUCT_DIMENSION, ProductDimension(nulls=NullRule.SKIP), CUSTOMER_DIMENSION],
)
def test_scd2_versions_are_contiguous_and_only_latest_is_current(odd_orders, dimension):
    versions_by_key = defaultdict(list)
    for version in (
        dimension.build(get_accepted_orders(odd_orders))
        .orderBy(dimension.version_no)
        .collect()
    ):
        versions_by_key[version[dimension.key]].append(version)
    for versions in versions_by_key.values():
        assert [version.is_current for version in versions] == [0] * (
            len(versions) - 1
        ) + [1]
        assert all(
            prev.valid_to + timedelta(1) == curr.valid_from
            for prev, curr in pairwise(versions)
        )


def test_tiers_and_labels_are_configurable_and_return_downgrades_tier(spark):
    sale_order = {"unit_price": "250"}
    return_order = {"unit_price": "250", "quantity": "-1", "order_date": "2024-01-04"}
    customer_dim = CustomerDimension(
        ladder=TWO_TIERS, labels=lambda key: {"is_walk_in": key == 1}
    )
    expected = [
        (1, 1, True, "Plus", day(1), day(3), 0),
        (2, 1, True, "Basic", day(4), None, 1),
    ]
    assert_same_rows(
        customer_dim.build(
            get_accepted_orders(raw_orders(spark, sale_order, return_order))
        ),
        expected,
    )
