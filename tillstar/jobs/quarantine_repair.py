"""Repair and release quarantined orders whose only defect is a valid but badly formatted product ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import parse_int
from tillstar.jobs.quality_gate import read_quarantine, write_unless_empty
from tillstar.operators.rules import violates_any_rule, not_null_rules
from tillstar.quality.gate import DEFAULT_GATE, Gate, trimmed_order_columns
from tillstar.schemas import ID_COLUMNS, QUARANTINE_SCHEMA
from tillstar.sources.ledger import MarkerLedger
from tillstar.sources.tables import Format, table_writer

STEPS = ("decide", "staging", "quarantine")

_REPAIRABLE_ID_PATTERN = r"\A *([0-9]+)(?:\.0+)? *\z"


def decide_repairs(quarantine_df: DataFrame, gate: Gate = DEFAULT_GATE) -> DataFrame:
    """Add `repaired_product_id` ('007', ' 7' and '7.0' become '7') and a `released` flag for rows that now pass."""
    parsed_id = parse_int(F.regexp_extract("product_id", _REPAIRABLE_ID_PATTERN, 1))
    repaired = quarantine_df.withColumn(
        "repaired_product_id", F.when(gate.accepts(parsed_id), parsed_id.cast("string"))
    )
    return repaired.withColumn(
        "released",
        F.col("repaired_product_id").isNotNull()
        & ~violates_any_rule(not_null_rules(ID_COLUMNS)),
    )


def run_quarantine_repair(
    spark: SparkSession,
    staging_path: str,
    quarantine_path: str,
    journal_root: str,
    *,
    gate: Gate = DEFAULT_GATE,
    file_format: Format = Format.CSV,
    stop_after: str | None = None,
) -> DataFrame:
    """Move repairable rows from quarantine to staging, and return the repair decision for every quarantined row.

    Decisions are persisted to the journal before either table is modified, and both tables are written from it. The
    next run resumes an interrupted one, so no row is lost or staged twice.
    """
    ledger = MarkerLedger(spark, f"{journal_root}/_steps")
    run_id = f"repair-{len(ledger) // len(STEPS) + 1}"
    journal_path = f"{journal_root}/{run_id}"

    def write_decisions() -> None:
        decisions = decide_repairs(
            read_quarantine(spark, quarantine_path, file_format), gate
        )
        decisions.write.mode("overwrite").parquet(journal_path)

    def add_to_staging() -> None:
        released = (
            spark.read.parquet(journal_path)
            .filter("released")
            .withColumn("product_id", F.col("repaired_product_id"))
        )
        write_unless_empty(
            released.select(trimmed_order_columns()),
            f"{staging_path}/{run_id}",
            file_format,
        )

    def rewrite_quarantine() -> None:
        unreleased = (
            spark.read.parquet(journal_path)
            .filter(~F.col("released"))
            .select(QUARANTINE_SCHEMA.names)
        )
        table_writer(unreleased, file_format).save(quarantine_path)

    ledger.run_steps(
        run_id,
        dict(zip(STEPS, (write_decisions, add_to_staging, rewrite_quarantine))),
        stop_after,
    )
    return spark.read.parquet(journal_path)
