"""Reconciliation of row counts and amounts between the landing zone and the fact table."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import (
    sum_exact_amounts,
    to_exact_amount,
    to_money_or_zero,
)
from tillstar.operators.rules import violates_any_rule
from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.star.facts import with_version_numbers
from tillstar.star.orders import get_accepted_orders

_FOREIGN_KEY_CHECKS = {
    "no_product_version": "product_sk",
    "no_customer_version": "customer_sk",
    "no_store": "store_id",
    "no_date": "order_date",
}


def reconcile_daily_loads(
    raw_orders: DataFrame, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Report landed, quarantined and fact rows per landing date, plus counts and amounts with null foreign keys.

    Landed rows and facts are counted independently to expose any join that drops or duplicates orders.
    """
    landing_counts = raw_orders.groupBy("landing_date").agg(
        F.count("*").alias("landed_rows"),
        F.count_if(violates_any_rule(gate.rules)).alias("quarantined_rows"),
    )
    null_key_conditions = {
        name: F.col(foreign_key).isNull()
        for name, foreign_key in _FOREIGN_KEY_CHECKS.items()
    }
    amount = to_exact_amount(F.col("total_amount"))
    facts = with_version_numbers(
        get_accepted_orders(raw_orders, "landing_date", gate=gate)
    )
    fact_totals = facts.groupBy("landing_date").agg(
        F.count("*").alias("fact_rows"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in null_key_conditions.items()
        ],
        to_money_or_zero(sum_exact_amounts(amount)).alias("amount"),
        to_money_or_zero(
            sum_exact_amounts(F.when(reduce(or_, null_key_conditions.values()), amount))
        ).alias("unmatched_amount"),
    )
    return landing_counts.join(fact_totals, "landing_date", "left").fillna(0)
