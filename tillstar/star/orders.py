"""Typed orders, the common input of the star schema and the reports."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import parse_date, parse_decimal, parse_int, trimmed
from tillstar.operators.keyed import first_per_key, nulls_last
from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.schemas import ORDER_COLUMNS

TYPED_COLUMNS = (*ORDER_COLUMNS, "total_amount")

_PARSERS = {
    "customer_id": parse_int,
    "product_id": parse_int,
    "store_id": parse_int,
    "quantity": parse_int,
    "unit_price": parse_decimal,
    "order_date": parse_date,
}


@cache
def _typed_columns() -> tuple[Column, ...]:
    return tuple(
        _PARSERS.get(name, trimmed)(F.col(name)).alias(name) for name in ORDER_COLUMNS
    )


def parse_orders(raw_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the order columns, add `total_amount` and pass through `extra_columns`. Unparseable values become null."""
    total_amount = (F.col("quantity") * F.col("unit_price")).alias("total_amount")
    return raw_orders.select(*_typed_columns(), *extra_columns).select(
        *ORDER_COLUMNS, total_amount, *extra_columns
    )


def get_accepted_orders(
    raw_orders: DataFrame, *extra_columns: str, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Parse the rows that pass the quality gate, without deduplicating. Supports batch and streaming DataFrames."""
    return parse_orders(gate.passed(raw_orders), *extra_columns)


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep the row with the latest `landing_date` per non-null order id, with that id's row count in `copies`.

    Ties are broken by the remaining order columns, ascending, so the result does not depend on input order.
    """
    latest_first = -F.unix_date("landing_date")
    tiebreak_columns = [name for name in ORDER_COLUMNS if name != "order_id"]
    orders_with_id = orders.filter(F.col("order_id").isNotNull())
    return first_per_key(
        orders_with_id,
        ["order_id"],
        [latest_first, *nulls_last(tiebreak_columns)],
        F.count("*").alias("copies"),
    )
