"""Standalone data quality jobs: rule checks on any table, and foreign key checks against large parent tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstar.operators.profile import duplicate_keys, orphan_lookup
from tillstar.operators.rules import (
    Rules,
    filter_invalid_rows,
    flag_violations,
    rule_count_aggregates,
)
from tillstar.session import run_concurrently
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.tables import create_literal_df


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values must exist in `parent_keys`, a single-column DataFrame."""

    column: str
    parent_keys: DataFrame


def _observe_rule_counts(df: DataFrame, rules: Rules) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects `rule_count_aggregates` during the first write of the DataFrame."""
    observation = Observation()
    return (
        df.observe(
            observation,
            *[count.alias(name) for name, count in rule_count_aggregates(rules).items()]
        ),
        observation,
    )


def run_rules(df: DataFrame, rules: Rules, violations_path: str) -> DataFrame:
    """Write the rows that violate a rule, with their `reasons`, and return per-rule counts from the same scan."""
    observed_df, observation = _observe_rule_counts(df, rules)
    filter_invalid_rows(observed_df, rules).write.mode("overwrite").parquet(
        violations_path
    )
    counts = observation.get
    report = [
        {
            "rule_name": name,
            "checked_rows": counts["total"],
            "broken_rows": counts[name],
        }
        for name in rules
    ]
    return create_literal_df(df.sparkSession, report)


def run_key_checks(
    df: DataFrame,
    key_cols: Sequence[str],
    foreign_keys: Mapping[str, ForeignKey],
    output_root: str,
) -> dict[str, int]:
    """Write a table partitioned into `outcome=passed` and `outcome=failed`, and return the check metrics.

    A row fails if a key or foreign key column is null (`null_key_rows`), or if a foreign key has no match in its
    parent table (counted under that foreign key's name). `duplicate_keys` are counted but do not fail any row.
    """
    spark = df.sparkSession
    required_cols = dict.fromkeys(
        [*key_cols, *(fk.column for fk in foreign_keys.values())]
    )
    rules = {
        "null_key_rows": reduce(or_, map(F.isnull, required_cols)),
        **{name: F.col(name) for name in foreign_keys},
    }
    orphan_tasks = [
        partial(orphan_lookup, df, fk.column, fk.parent_keys, name)
        for name, fk in foreign_keys.items()
    ]
    with scratch_scope():
        duplicate_count, *orphan_lookups = run_concurrently(
            spark, [duplicate_keys(df, key_cols).count, *orphan_tasks]
        )
        for lookup in orphan_lookups:
            df = lookup.add_to(df)
        observed_df, observation = _observe_rule_counts(df, rules)
        flagged_df = flag_violations(observed_df, rules).withColumn(
            "outcome", F.when(F.col("dq_failed"), "failed").otherwise("passed")
        )
        flagged_df.drop("dq_failed", *foreign_keys).write.mode("overwrite").partitionBy(
            "outcome"
        ).parquet(output_root)
    counts = observation.get | {"duplicate_keys": duplicate_count}
    metric_names = (
        "total",
        "null_key_rows",
        "duplicate_keys",
        *foreign_keys,
        "passed",
        "failed",
    )
    return {name: counts[name] for name in metric_names}
