import math
import random
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import day, table
from tillstar.functions.dates import calendar_attributes, format_month, week_start
from tillstar.functions.money import to_exact_amount, exact_sum, to_money
from tillstar.functions.text import (
    parse_date,
    parse_decimal,
    parse_int,
    parse_plain_int,
    trimmed,
)
from tillstar.functions.tiers import LOYALTY_TIERS, TierThresholds


def evaluate_column_function(spark, column_fn, values, data_type="string") -> dict:
    df = table(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def generate_typos(*texts: str) -> set[str]:
    """Generate synthetic variants of each text with one character inserted, replaced or removed."""
    replacements = ["", *"019+-.,:eEdfxTZ_ \t\n\x00\xa0\uff17"]
    edits = product(texts, range(max(map(len, texts)) + 1), (0, 1), replacements)
    return {
        text[:pos] + replacement + text[pos + num_removed :]
        for text, pos, num_removed, replacement in edits
    }


def whole_number(text):
    return (
        int(text)
        if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def decimal_number(text):
    match = re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
    return float(text) if match and math.isfinite(float(text)) else None


def calendar_date(text):
    try:
        return date.fromisoformat(
            re.fullmatch(r" *([0-9]{4}-[0-9]{2}-[0-9]{2}) *", text)[1]
        )
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parser", "by_hand", "texts"),
    [
        (
            parse_int,
            whole_number,
            ["7", "007", "-12", "7.0", "2147483647", "-2147483648"],
        ),
        (
            parse_decimal,
            decimal_number,
            ["9.5", ".5", "-12.", "1e3", "1e308", "NaN", "Infinity", "0x1p3"],
        ),
        (
            parse_date,
            calendar_date,
            ["2024-02-29", "2023-12-31", "0001-01-01", "1582-10-10", "2024-1-5"],
        ),
    ],
)
def test_parsers_accept_exactly_the_allowed_formats(
    spark, configure, ansi, parser, by_hand, texts
):
    configure({"spark.sql.ansi.enabled": ansi})
    values = generate_typos(*texts)
    assert evaluate_column_function(spark, parser, [None, *values]) == {
        None: None,
        **{text: by_hand(text) for text in values},
    }


def test_parse_plain_int_accepts_only_canonical_form(spark):
    expected = {
        "7": 7,
        "-7": -7,
        "0": 0,
        "007": None,
        "+7": None,
        " 7": None,
        "-0": None,
        "": None,
    }
    assert evaluate_column_function(spark, parse_plain_int, expected) == expected


def test_trimming_removes_only_spaces(spark):
    expected = {
        " a b ": "a b",
        "\ta": "\ta",
        "\xa0": "\xa0",
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, trimmed, expected) == expected


def test_half_cents_round_away_from_zero(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        0.025: 0.03,
        0.004999: 0.0,
        1e20: 1e20,
        None: None,
    }
    assert (
        evaluate_column_function(
            spark, lambda amount: to_money(to_exact_amount(amount)), expected, "double"
        )
        == expected
    )


def test_exact_sum_avoids_floating_point_error(spark):
    cents = random.Random(1).choices(range(-5_000, 50_000), k=2_000)
    amounts_df = table(
        spark, [(amount / 100,) for amount in cents], "amount double"
    ).repartition(5)
    assert amounts_df.agg(to_money(exact_sum("amount"))).first()[0] == sum(cents) / 100


@pytest.mark.parametrize("tasks", [1, 7])
def test_large_total_is_exact_regardless_of_partitioning(spark, tasks):
    amounts_df = spark.range(600_000, numPartitions=tasks).withColumn(
        "amount", F.col("id") % 2 + 249_999.49
    )
    assert (
        amounts_df.agg(to_money(exact_sum("amount"))).first()[0] == 149_999_994_000.00
    )


def test_totals_avoid_double_rounding_and_include_extreme_amounts(spark):
    amounts = [
        (1, 99.9949996),
        (2, 0.0049996),
        (2, 0.0000003),
        (3, 1e308),
        (3, 5.0),
        (4, 3e12),
        (4, 0.25),
        (5, None),
    ]
    totals_df = (
        table(spark, amounts, "id int, amount double")
        .groupBy("id")
        .agg(to_money(exact_sum("amount")))
    )
    assert dict(totals_df.collect()) == {
        1: 99.99,
        2: 0.0,
        3: 1e308,
        4: 3_000_000_000_000.25,
        5: None,
    }


def test_tier_thresholds_are_inclusive_and_null_spend_is_gold(spark):
    expected = {
        -1.0: "Bronze",
        99.99: "Bronze",
        100.0: "Silver",
        499.99: "Silver",
        500.0: "Gold",
        None: "Gold",
    }
    assert (
        evaluate_column_function(spark, LOYALTY_TIERS.tier, expected, "double")
        == expected
    )


@pytest.mark.parametrize("thresholds", [(1,), (2, 1), (1, 1)])
def test_tiers_reject_missing_or_non_increasing_thresholds(thresholds):
    with pytest.raises(ValueError):
        TierThresholds(("low", "middle", "high"), thresholds)


def test_calendar_expressions_match_standard_library(spark):
    def build_calendar_struct(date_col):
        return F.struct(
            *calendar_attributes(date_col).values(),
            format_month(date_col),
            week_start(date_col),
        )

    for input_date, actual in evaluate_column_function(
        spark, build_calendar_struct, map(day, range(-10, 370)), "date"
    ).items():
        monday = date.fromisocalendar(*input_date.isocalendar()[:2], 1)
        assert actual[:4] == (
            input_date.year,
            input_date.month,
            input_date.day,
            (input_date.month + 2) // 3,
        )
        assert actual[4:] == (
            input_date.ctime()[:3],
            input_date.weekday() > 4,
            f"{input_date:%Y-%m}",
            monday,
        )
