"""Tests for sales and loyalty reports, using small order sets with hand-computed results."""

from tests.support import assert_same_rows, day, order

# Customer 1 is Bronze from day 29, Silver from day 31 and Gold from day 36, the first Monday of February. Customer 2
# is Gold from day 30 and, after a return, Silver from day 33.
TWO_CUSTOMER_ORDERS = (
    order(29, 60),
    order(31, 40),
    order(36, 400),
    order(30, 500, customer=2),
    order(33, 300, customer=2, quantity=-1),
)


def test_placeholder_labels_use_id_modulo_including_negative_and_null_ids(ask):
    ids = [
        ("4", 6, "5"),
        ("5", 7, "-1"),
        ("6", 8, "2"),
        ("-1", 8, "WEB"),
        ("-4", 8, "2"),
        ("guest", 8, "2"),
    ]
    orders = [
        order(customer=customer, product=product) | {"store_id": store}
        for customer, product, store in ids
    ]
    cities = [
        (4, "New York"),
        (5, "Los Angeles"),
        (6, "Chicago"),
        (-1, "Houston"),
        (-4, "New York"),
    ]
    customers = [(id_, f"Customer {id_}@example.com", city) for id_, city in cities] + [
        (None, None, "Houston")
    ]
    assert_same_rows(
        ask("dim_customer", *orders).select("customer_id", "email", "city"), customers
    )
    products = [
        (6, "Widget", "Electronics"),
        (7, "Gadget", "Accessories"),
        (8, "Doohickey", "Electronics"),
    ]
    assert_same_rows(
        ask("dim_product", *orders).select("product_id", "product_name", "category"),
        products,
    )
    stores = [
        ("New York", "East", 5),
        ("Phoenix", "Southwest", -1),
        ("Chicago", "Midwest", 2),
    ]
    assert_same_rows(
        ask("dim_store", *orders), [(*store, f"Store {store[-1]}") for store in stores]
    )


def test_spend_that_rounds_below_silver_threshold_is_bronze(ask):
    result_df = ask("customer_running_spend", order(price=99.9949996))
    assert_same_rows(result_df, [(1, day(1), 99.99, 99.99, "Bronze", None)])


def test_tier_before_order_excludes_same_day_and_undated_orders(ask):
    result_df = ask(
        "tier_before_order",
        order(None, 900),
        order(1, 100),
        order(2, 400),
        order(2, 1),
        order(3, 1),
    )
    expected = [
        (None, None, None),
        (day(1), 0.0, "Bronze"),
        *[(day(2), 100.0, "Silver")] * 2,
        (day(3), 501.0, "Gold"),
    ]
    assert_same_rows(
        result_df.select("order_date", "prior_spend", "prior_tier"), expected
    )


def test_rfm_scores_are_based_on_count_of_strictly_lower_ranked_customers(ask):
    result_df = ask(
        "customer_rfm",
        *TWO_CUSTOMER_ORDERS,
        order(33, 5, customer=3),
        order(None, 900, customer=3),
    )
    assert_same_rows(
        result_df,
        [(1, 0, 3, 500.0, 4, 4, 4), (2, 3, 2, 200.0, 1, 2, 2), (3, 3, 1, 5.0, 1, 1, 1)],
    )


def test_top_products_returns_ten_per_month_and_breaks_ties_by_lowest_id(ask):
    january_orders = [order(1, 10, product=product) for product in range(1, 13)]
    result_df = ask(
        "top_products",
        *january_orders,
        order(2, 5, product=12),
        order(3, 10, product=1, quantity=-1),
        order(32, 3),
    )
    top_products = [
        (12, 15.0, 2, 5.0),
        *(
            (product, 10.0, 1, 3.0 if product == 7 else 10.0)
            for product in range(2, 11)
        ),
    ]
    expected = [
        ("West", "2024-01", rank, *row)
        for rank, row in enumerate(top_products, start=1)
    ]
    assert_same_rows(result_df, [*expected, ("West", "2024-02", 1, 7, 3.0, 1, 3.0)])


def test_price_version_sales_reports_sales_rate_and_premium(ask):
    result_df = ask(
        "price_version_sales",
        order(1, 10),
        order(1, 12, quantity=3),
        order(3, 8, quantity=5),
        order(6, 8),
    )
    expected = [
        (7, 1, 10.0, 2, 4, 46.0, 6.0, 2.0, None, None),
        (7, 2, 8.0, 4, 6, 48.0, 0.0, 1.5, 10.0, 2.0),
    ]
    assert_same_rows(result_df, expected)


def test_price_elasticity_requires_three_days_and_two_prices(ask):
    falling_demand = [
        order(1, 1, quantity=16),
        order(2, 2, quantity=3),
        order(2, 9),
        order(3, 4),
        order(4, 5, quantity=-1),
    ]
    result_df = ask(
        "price_elasticity",
        *falling_demand,
        *[order(day_number, product=8) for day_number in (1, 2, 3)],
        order(product=9),
    )
    assert_same_rows(
        result_df, [(7, 3, -2.0, 2.772589), (8, 3, None, None), (9, 1, None, None)]
    )


def test_revenue_is_grouped_by_point_in_time_and_current_tier(ask):
    expected = [
        ("2024-01", "Bronze", "Gold", 1, 1, 60.0),
        ("2024-01", "Silver", "Gold", 1, 1, 40.0),
        ("2024-02", "Gold", "Gold", 1, 1, 400.0),
        ("2024-01", "Gold", "Silver", 1, 1, 500.0),
        ("2024-02", "Silver", "Silver", 1, 1, -300.0),
        ("2024-01", None, None, 1, 0, 10.0),
    ]
    assert_same_rows(
        ask("revenue_by_tier", *TWO_CUSTOMER_ORDERS, order(30, customer="guest")),
        expected,
    )


def test_tier_population_forward_fills_days_without_orders(ask):
    rows = ask("tier_population_daily", *TWO_CUSTOMER_ORDERS).collect()
    expected_silver = [
        (0, 0, 0),
        (0, 0, 0),
        (1, 1, 0),
        (1, 0, 0),
        (2, 1, 0),
        (2, 0, 0),
        (2, 0, 0),
        (1, 0, 1),
    ]
    assert len(rows) == 3 * len(expected_silver)
    assert [row[2:] for row in sorted(rows) if row.tier == "Silver"] == expected_silver


def test_tier_migration_reports_transitions_and_durations(ask):
    result_df = ask(
        "tier_migration",
        *TWO_CUSTOMER_ORDERS,
        order(20, 99, customer=3),
        order(25, 1, customer=3),
    )
    february_rows = [
        ("2024-02", "Silver", "Gold", 1, 1, 5.0, 5),
        ("2024-02", "Gold", "Silver", 1, 1, 3.0, 3),
    ]
    assert_same_rows(
        result_df, [("2024-01", "Bronze", "Silver", 2, 2, 3.5, 5), *february_rows]
    )


def test_snapshots_cover_month_ends_and_last_order_date(ask):
    january_rows = [
        (day(31), 1, 2, "Silver", 1, 100.0),
        (day(31), 2, 1, "Gold", 2, 500.0),
    ]
    last_day_rows = [
        (day(36), 1, 3, "Gold", 1, 500.0),
        (day(36), 2, 2, "Silver", 4, 200.0),
    ]
    assert_same_rows(
        ask("customer_month_end_snapshot", *TWO_CUSTOMER_ORDERS),
        january_rows + last_day_rows,
    )


def test_cohort_retention_includes_weeks_without_orders(ask):
    result_df = ask("cohort_retention", *TWO_CUSTOMER_ORDERS, order(28, customer=3))
    first_cohort = [
        (day(22), 0, 1, 1, 1.0, 0),
        (day(22), 1, 1, 0, 0.0, 0),
        (day(22), 2, 1, 0, 0.0, 0),
    ]
    assert_same_rows(
        result_df,
        [*first_cohort, (day(29), 0, 2, 2, 1.0, 0), (day(29), 1, 2, 1, 0.5, 1)],
    )
