"""Tests for SCD2 history, overlapping validity periods and point-in-time joins."""

import random
from itertools import groupby, product

import pytest

from tests.support import assert_same_rows, day, get_physical_plan, table
from tillstar.operators.history import (
    NullRule,
    build_scd2_history,
    diff_histories,
    overlay_histories,
)
from tillstar.operators.periods import audit, resolve_overlaps, merge_adjacent_periods
from tillstar.operators.point_in_time import (
    SHORT_HISTORY,
    PointInTimeLookup,
    as_of_join,
)

PRICES = {1: 10, 2: 10, 3: None, 5: 10, 6: 12, 9: 10}


def build_price_history(spark, prices, null_policy):
    prices_df = table(
        spark,
        [(7, day(day_num), price) for day_num, price in prices.items()],
        "id int, day date, price int",
    )
    return build_scd2_history(prices_df, ["id"], "day", ["price"], null_policy)


def versions(spark, rows, value_col="value"):
    dated_rows = [(key, value, day(start), day(end)) for key, value, start, end in rows]
    return table(
        spark, dated_rows, f"id int, {value_col} int, valid_from date, valid_to date"
    )


def create_events_df(spark, rows):
    return table(
        spark, [(key, day(day_num)) for key, day_num in rows], "id int, day date"
    ).repartition(4)


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (NullRule.RESTART, [(10, 1, 4), (10, 5, 5), (12, 6, 8), (10, 9, None)]),
        (
            NullRule.VERSION,
            [(10, 1, 2), (None, 3, 4), (10, 5, 5), (12, 6, 8), (10, 9, None)],
        ),
        (NullRule.SKIP, [(10, 1, 5), (12, 6, 8), (10, 9, None)]),
    ],
)
def test_scd2_history_applies_null_policy(spark, rule, expected):
    numbered = enumerate(expected, start=1)
    rows = [
        (7, version_no, price, day(start), day(end), end is None)
        for version_no, (price, start, end) in numbered
    ]
    assert_same_rows(build_price_history(spark, PRICES, rule), rows)


def test_scd2_history_sorts_null_dates_first(spark):
    history_df = build_price_history(spark, {None: 9, 1: 10}, NullRule.RESTART)
    assert_same_rows(
        history_df, [(7, 1, 9, None, day(0), 0), (7, 2, 10, day(1), None, 1)]
    )


@pytest.mark.parametrize("form", ["range", "as of"])
def test_point_in_time_joins_match_brute_force_lookup(spark, either_join, form):
    history = [
        (1, 1, None, 0),
        (1, 2, 1, 4),
        (1, 3, 5, None),
        (2, 1, 2, 2),
        (2, 2, 6, 7),
        (None, 1, 1, None),
    ]
    events = [*product([1, 2, 3, None], [None, *range(-1, 10)]), *[(1, 4)] * 20]

    def get_value_as_of(key, day_num):
        candidates = [
            version
            for version in history
            if None not in (key, day_num, version[2]) and version[0] == key
        ]
        return next(
            (
                value
                for _, value, start, end in candidates
                if start <= day_num <= (end or day_num)
            ),
            None,
        )

    if form == "range":
        joined_df = PointInTimeLookup(versions(spark, history), "id", "day").add_to(
            create_events_df(spark, events)
        )
    else:
        joined_df = as_of_join(
            create_events_df(spark, events), versions(spark, history), "id", "day"
        )
    assert_same_rows(
        joined_df,
        [(key, day(day_num), get_value_as_of(key, day_num)) for key, day_num in events],
    )


def test_long_history_lookup_avoids_range_join(spark):
    daily_versions = [
        (1, day_num, day_num, day_num) for day_num in range(SHORT_HISTORY + 1)
    ]
    joined_df = PointInTimeLookup(versions(spark, daily_versions), "id", "day").add_to(
        create_events_df(spark, [(1, 50), (1, -1)])
    )
    assert "Join condition: None" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, [(1, day(50), 50), (1, day(-1), None)])


def test_overlay_splits_versions_where_other_history_changes(spark):
    tiers_df = versions(spark, [(1, 10, 3, 6), (1, 20, 7, None), (2, 10, 1, 2)], "tier")
    homes_df = versions(
        spark, [(1, 100, 1, 4), (1, 200, 7, 8), (3, 300, 1, None)], "home"
    )
    intervals = [
        (1, 3, 4, 10, 100),
        (1, 5, 6, 10, None),
        (1, 7, 8, 20, 200),
        (1, 9, None, 20, None),
        (2, 1, 2, 10, None),
    ]
    expected = [
        (key, day(start), day(end), *values) for key, start, end, *values in intervals
    ]
    assert_same_rows(overlay_histories(tiers_df, homes_df, ["id"]), expected)


def test_diff_histories_is_null_safe(spark):
    before_df = versions(
        spark, [(None, None, None, 2), (1, 5, 1, None), (2, 5, 3, None)]
    )
    after_df = versions(spark, [(None, None, None, 2), (1, 5, 1, 3), (1, 6, 4, None)])
    changes_df = diff_histories(
        before_df, after_df, ["id"], ["value", "valid_to"]
    ).select("id", "change", "value")
    assert_same_rows(
        changes_df,
        [(None, "keep", None), (1, "update", 5), (1, "insert", 6), (2, "delete", 5)],
    )


@pytest.fixture(scope="module")
def tangled_periods(spark):
    """Return random overlapping periods (key, row number, tier, start day, end day) as tuples and as a DataFrame."""
    choice = random.Random(3).choice
    starts = [choice(range(1, 60)) for _ in range(400)]
    rows = [
        (
            choice([0, *range(40)] + [0] * 20),
            row_num,
            choice([1, 2, None]),
            start,
            choice([None, *range(start, start + 12)]),
        )
        for row_num, start in enumerate(starts)
    ]
    dated_rows = [
        (*row[:3], day(row[3]), day(row[4]), int(row[4] is None)) for row in rows
    ]
    return rows, table(
        spark,
        dated_rows,
        "id int, number int, tier int, valid_from date, valid_to date, is_current int",
    )


def get_covering_versions(rows, key, day_num):
    return [
        row
        for row in rows
        if row[0] == key and row[3] <= day_num <= (row[4] or day_num)
    ]


def test_period_repair_matches_brute_force_and_is_idempotent(
    spark, configure, tangled_periods
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows, periods_df = tangled_periods
    horizon, expected = 100, []
    for key in {row[0] for row in rows}:
        ranked = {
            d: sorted(
                get_covering_versions(rows, key, d), key=lambda row: (row[3], row[1])
            )
            for d in range(horizon + 1)
        }
        for tier, group in groupby(
            ranked, key=lambda d: [latest[2] for latest in ranked[d][-1:]]
        ):
            days = list(group)
            if tier:
                expected.append(
                    (
                        key,
                        *tier,
                        day(days[0]),
                        day(days[-1]) if days[-1] < horizon else None,
                    )
                )

    repaired_df = merge_adjacent_periods(
        resolve_overlaps(periods_df, "id", "number"), "id", ["tier"]
    )
    assert_same_rows(
        repaired_df.select("id", "tier", "valid_from", "valid_to"), expected
    )
    assert_same_rows(
        merge_adjacent_periods(
            resolve_overlaps(repaired_df, "id", "version_no"), "id", ["tier"]
        ),
        repaired_df,
    )


def test_audit_overlap_and_gap_counts_match_brute_force(tangled_periods):
    rows, periods_df = tangled_periods
    expected = []
    for key in {row[0] for row in rows}:
        starts = [row[3] for row in rows if row[0] == key]
        coverage = [
            get_covering_versions(rows, key, day_num)
            for day_num in range(min(starts), max(starts) + 1)
        ]
        expected.append(
            (
                key,
                len(
                    {row for matches in coverage if len(matches) > 1 for row in matches}
                ),
                coverage.count([]),
            )
        )
    assert_same_rows(
        audit(periods_df, "id").select("id", "overlapping_periods", "gap_days"),
        expected,
    )
