"""Quality gate that validates raw, untyped orders before they are loaded into the warehouse.

An order fails only if one of its four ids is missing or its product id is invalid. Duplicate order ids are
counted but not rejected. Orders with an unparseable quantity, price or date also pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.text import (
    empty_as_null,
    is_missing,
    parse_int,
    parse_plain_int,
    trimmed,
)
from tillstar.operators.rules import (
    Rules,
    violates_any_rule,
    not_null_rules,
    rule_count_aggregates,
)
from tillstar.schemas import PARTITION_COLUMNS, ID_COLUMNS, ORDER_COLUMNS
from tillstar.sources.landing import delivery_file_path

# Valid product ids range from 1 to this value, inclusive.
MAX_PRODUCT_ID = 500

# An IN-list lookup is twice as fast as parsing the id, but the list is embedded in every query plan.
_MAX_IN_LIST_SIZE = 1_000

SUMMARY_COLUMNS = (
    "total",
    "null_order_id",
    "null_customer_id",
    "null_product_id",
    "null_store_id",
    "duplicate_order_ids",
    "invalid_product_ids",
    "passed",
    "failed",
)


@dataclass(frozen=True)
class Gate:
    """Configurable validator that splits raw orders into staging and quarantine rows and reports quality metrics.

    If `exact_spelling` is set, a product id must be in canonical decimal form; otherwise '007' and ' 7' pass as 7.
    """

    last_product_id: int = MAX_PRODUCT_ID
    exact_spelling: bool = True

    def accepts(self, product_id: Column) -> Column:
        """Return whether a numeric product id is in the valid range. The result is never null."""
        return F.coalesce(product_id.between(1, self.last_product_id), F.lit(False))

    @cached_property
    def rules(self) -> Rules:
        """A not-null rule for each required id, plus `invalid_product_id`, which ignores missing product ids."""
        raw_id = F.col("product_id")
        if self.exact_spelling and self.last_product_id <= _MAX_IN_LIST_SIZE:
            id_literals = ", ".join(
                f"'{number}'" for number in range(1, self.last_product_id + 1)
            )
            is_valid = F.expr(f"product_id IN ({id_literals})")
        else:
            is_valid = self.accepts(
                parse_plain_int(raw_id) if self.exact_spelling else parse_int(raw_id)
            )
        return {
            **not_null_rules(ID_COLUMNS),
            "invalid_product_id": ~is_missing(raw_id) & ~is_valid,
        }

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the valid rows unchanged. No rule evaluates to null, so each can be pushed down to the scan."""
        return df.filter(
            reduce(and_, [~violation for violation in self.rules.values()])
        )

    def staging_rows(
        self, df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the valid rows in the staging schema: trimmed order columns, without lineage columns."""
        return self.passed(df).select(*trimmed_order_columns(), *extra_columns)

    def quarantine_rows(
        self, df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the invalid rows with `source_file`. Values stay untrimmed so the cause of failure is visible."""
        raw_columns = [empty_as_null(F.col(name)).alias(name) for name in ORDER_COLUMNS]
        return df.filter(violates_any_rule(self.rules)).select(
            *raw_columns, "source_file", *extra_columns
        )

    def summary(self, df: DataFrame) -> DataFrame:
        """Return the nine summary counts as one row, using one scan and one shuffle. All are 0 for empty input.

        `duplicate_order_ids` counts ids found on multiple rows, treating missing ids as one id. The others count rows.
        """
        # Group separately by order id and by violation bitmask, so each id needs only a single counter.
        rule_bits = {name: 1 << index for index, name in enumerate(self.rules)}
        violation_mask = sum(
            F.when(self.rules[name], bit).otherwise(0)
            for name, bit in rule_bits.items()
        )
        flagged = df.select(
            empty_as_null(F.col("order_id")).alias("order_id"),
            violation_mask.alias("broken"),
        )
        group_counts = flagged.groupingSets(
            [["order_id"], ["broken"]], "order_id", "broken"
        ).count()

        violation_mask, count = F.col("broken"), F.col("count")
        conditions = {
            name: violation_mask.bitwiseAND(bit) != 0 for name, bit in rule_bits.items()
        }
        conditions |= {
            "total": violation_mask >= 0,
            "passed": violation_mask == 0,
            "failed": violation_mask > 0,
        }
        totals = group_counts.agg(
            *[
                F.zeroifnull(F.sum(F.when(condition, count))).alias(name)
                for name, condition in conditions.items()
            ],
            F.count_if(violation_mask.isNull() & (count > 1)).alias(
                "duplicate_order_ids"
            ),
        )
        return totals.withColumnRenamed(
            "invalid_product_id", "invalid_product_ids"
        ).select(*SUMMARY_COLUMNS)

    def scorecard(self, raw_orders: DataFrame) -> DataFrame:
        """Return the summary counts per landing partition, plus `resent_rows` (order id seen on an earlier day)."""
        first_landing_date = F.min("landing_date").over(Window.partitionBy("order_id"))
        is_resent = F.col("order_id").isNotNull() & (
            F.col("landing_date") > first_landing_date
        )
        per_id_and_partition = self._per_order_id(raw_orders, *PARTITION_COLUMNS)
        counts = per_id_and_partition.withColumn(
            "resent_rows", F.when(is_resent, F.col("total")).otherwise(0)
        )
        return counts.groupBy(*PARTITION_COLUMNS).agg(
            *_summary_aggregates(), F.sum("resent_rows").alias("resent_rows")
        )

    def _per_order_id(self, df: DataFrame, *group_columns: str) -> DataFrame:
        counts = [
            count.alias(name)
            for name, count in rule_count_aggregates(self.rules).items()
        ]
        per_id = df.groupBy(
            empty_as_null(F.col("order_id")).alias("order_id"), *group_columns
        ).agg(*counts)
        return per_id.withColumnRenamed(
            "invalid_product_id", "invalid_product_ids"
        ).withColumn("duplicate_order_ids", (F.col("total") > 1).cast("int"))


DEFAULT_GATE = Gate()


def trimmed_order_columns() -> list[Column]:
    """Return the order columns trimmed, with empty strings converted to null."""
    return [trimmed(F.col(name)).alias(name) for name in ORDER_COLUMNS]


def with_source_file(raw_orders: DataFrame) -> DataFrame:
    """Add a `source_file` column derived from each row's landing partition."""
    return raw_orders.withColumn(
        "source_file",
        delivery_file_path(F.col("landing_date"), F.col("landing_channel")),
    )


def _summary_aggregates() -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in SUMMARY_COLUMNS]
