"""Tests for delivery, value and spend quality checks, using small order sets with hand-computed results."""

from tests.support import assert_same_rows, day, order
from tillstar.schemas import ORDER_COLUMNS

PLACEHOLDER_UUID = "00000000-0000-0000-0000-000000000000"


def landed(number: int, **changes) -> dict:
    return {"landing_date": day(number), **changes}


def test_scorecard_counts_per_partition_and_detects_resent_ids_across_days(ask):
    first_day = [
        {},
        {},
        {"order_id": ""},
        {"order_id": None, "store_id": ""},
        {"order_id": "b", "product_id": "007"},
    ]
    result_df = ask(
        "dq_daily_scorecard",
        *first_day,
        landed(2, order_id="b", landing_channel="shop", product_id=None),
    )
    expected = [
        (day(1), "online", 5, 2, 0, 0, 1, 2, 1, 2, 3, 0),
        (day(2), "shop", 1, 0, 0, 1, 0, 0, 0, 0, 1, 1),
    ]
    assert_same_rows(result_df, expected)


def test_landing_completeness_uses_same_weekday_baseline(ask):
    row_counts = {1: 4, 8: 2, 15: 1, 22: 5}
    result_df = ask(
        "landing_completeness",
        *[
            landed(day_number)
            for day_number, count in row_counts.items()
            for _ in range(count)
        ],
    )
    results_by_date = {row.landing_date: row[2:] for row in result_df.collect()}
    expected_mondays = [
        (4, None, "ok"),
        (2, 4.0, "ok"),
        (1, 3.0, "low"),
        (5, 2.0, "high"),
    ]
    assert [
        results_by_date[day(day_number)] for day_number in row_counts
    ] == expected_mondays
    assert (len(results_by_date), results_by_date[day(9)]) == (22, (0, 0.0, "missing"))


def test_late_arrival_profile_reports_p95_delay(ask):
    result_df = ask(
        "late_arrival_profile",
        *map(landed, [0, *[1] * 17, 3, 31]),
        {"order_date": None},
    )
    assert_same_rows(result_df, [(day(1), 20, 1, 17, 2, 30, 2)])


def test_price_outliers_differ_from_monthly_median_by_more_than_4x(ask):
    january_orders = [
        order(on=1, price=price) for price in (2.4, 2.5, 9, 11, 40, 41, 0)
    ]
    result_df = ask(
        "price_outliers",
        *january_orders,
        order(on=32, price=-1),
        order(on=None, price=999),
    )
    expected = [
        (2.4, 10.0, "low"),
        (41.0, 10.0, "high"),
        (0.0, 10.0, "not_positive"),
        (-1.0, None, "not_positive"),
    ]
    assert_same_rows(result_df.select("unit_price", "median_price", "kind"), expected)


def test_label_conflicts_ignore_case_whitespace_and_unicode_normalization(ask):
    orders = [
        {"product_name": name}
        for name in ("Cafe\N{COMBINING ACUTE ACCENT}", " CAFÉ ", "Tea", None)
    ]
    catalog = [("7", "Café", "HOME"), ("7", "Café", None), ("08", "Lamp", "Home")]
    result_df = ask(
        "product_label_conflicts", *orders, {"product_id": "8"}, product_catalog=catalog
    )
    assert_same_rows(result_df, [(7, True, 4, 2, 1, 1, 0), (8, False, 1, 1, 1, 1, 1)])


def test_reconciliation_accounts_for_all_landed_rows_and_amounts(ask):
    unmatched_orders = [
        order(customer="guest", price=2),
        order(price=4) | {"store_id": "WEB"},
        order(None, 8, 2, product=8),
    ]
    result_df = ask(
        "star_reconciliation",
        order(price=1),
        *unmatched_orders,
        {"product_id": "0"},
        landed(2, order_id=None),
    )
    assert_same_rows(
        result_df,
        [
            (day(1), 5, 1, 4, 1, 2, 1, 1, 15.0, 14.0),
            (day(2), 1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
        ],
    )


def test_value_drift_is_fraction_of_distribution_that_shifted(ask):
    second_week = [
        landed(8, channel=channel) for channel in ("online", "kiosk", "kiosk", None)
    ]
    result_df = ask("dq_value_drift", landed(1), landed(7), *second_week, landed(29))
    assert result_df.count() == 5
    assert_same_rows(
        result_df.filter("drift > 0"), [(day(8), "channel", 4, 2, 0.75, "kiosk", 0.5)]
    )


def test_resent_order_impact_lists_only_customers_with_inflated_spend(ask):
    def make_deliveries(customer: int, order_id: str, *overrides: dict) -> list[dict]:
        return [
            order(customer=customer, price=60) | {"order_id": order_id} | override
            for override in overrides
        ]

    result_df = ask(
        "resent_order_impact",
        *make_deliveries(1, "copied", {}, {}),
        *make_deliveries(2, "changed", {"quantity": "9"}, landed(2, quantity="2")),
        *make_deliveries(3, "without price", *[{"unit_price": None}] * 2),
        *make_deliveries(4, "returned twice", *[{"quantity": "-1"}] * 2),
        *make_deliveries(5, PLACEHOLDER_UUID, {}, {"quantity": "2"}),
        *make_deliveries(
            6, PLACEHOLDER_UUID, {}, {}, dict.fromkeys(ORDER_COLUMNS[3:5])
        ),
    )
    expected = [
        (1, 1, 120.0, 60.0, "Silver", "Bronze"),
        (2, 1, 660.0, 120.0, "Gold", "Silver"),
    ]
    assert_same_rows(result_df, [*expected, (6, 1, 180.0, 120.0, "Silver", "Silver")])


def test_unmatched_returns_report_units_exceeding_running_balance(ask):
    transactions = [(1, 2), (2, -3), (3, 2), (3, -1), (4, -2), (5, 9)]
    result_df = ask(
        "unmatched_returns",
        *[order(day_number, quantity=units) for day_number, units in transactions],
    )
    assert_same_rows(result_df, [(1, 7, day(2), 3, 1), (1, 7, day(4), 2, 1)])
