"""Row-level data quality rules: flag, count and filter the rows that violate them."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import empty_as_null, is_missing

Rules = Mapping[str, Column]
"""Maps each rule name to its violation condition. A condition that evaluates to null is not a violation."""


def not_null_rules(columns: Iterable[str]) -> Rules:
    """Build a `null_<column>` rule for each string column, violated by nulls and empty strings."""
    return {f"null_{name}": is_missing(F.col(name)) for name in columns}


def violates_any_rule(rules: Rules) -> Column:
    """Return a non-null boolean column that is true when a row violates at least one rule."""
    return F.coalesce(reduce(or_, rules.values(), F.lit(False)), F.lit(False))


def flag_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Add `dq_failed` and `reasons` (comma-separated names of the violated rules, or null if there are none)."""
    reasons = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in rules.items()]
    )
    return df.withColumns(
        {"dq_failed": violates_any_rule(rules), "reasons": empty_as_null(reasons)}
    )


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(~violates_any_rule(rules))


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return each row that violates any rule once, with its `reasons`."""
    return flag_violations(df, rules).filter("dq_failed").drop("dq_failed")


def rule_count_aggregates(rules: Rules) -> dict[str, Column]:
    """Build aggregates that count `total` rows, violations per rule, `passed` and `failed` in a single pass."""
    has_violation = violates_any_rule(rules)
    return {
        "total": F.count("*"),
        **{name: F.count_if(condition) for name, condition in rules.items()},
        "passed": F.count_if(~has_violation),
        "failed": F.count_if(has_violation),
    }
