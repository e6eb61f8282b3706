"""Nightly pipeline: run landing files through the quality gate and write the star schema."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.quality_gate import read_quarantine, run_quality_gate
from tillstar.jobs.star_schema import StarFolders, load_staged_orders
from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.session import run_concurrently
from tillstar.sources.ledger import MarkerLedger
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.tables import Format, create_literal_df

STAGES = ("gate", "dimensions", "fact", "reconcile")


class ReconciliationError(RuntimeError):
    """Raised when row counts do not reconcile between stored tables."""


def run_nightly(
    spark: SparkSession,
    landing_pattern: str,
    output_root: str,
    run_id: str,
    *,
    gate: Gate = DEFAULT_GATE,
    file_format: Format = Format.CSV,
    allow_empty: bool = False,
    stop_after: str | None = None,
) -> StarFolders:
    """Overwrite `staging`, `quarantine` and `star` under `output_root`, and reconcile row counts against the input.

    Completed stages are checkpointed under `run_id`, such as the run date. Rerunning with the same ID resumes after
    the last completed stage, while a new ID rebuilds everything. `stop_after` ends the run after the named stage.
    Stages communicate only through stored tables, so a restart can begin at any of them.
    """
    staging_path, quarantine_path, summary_path = (
        f"{output_root}/{name}" for name in ("staging", "quarantine", "gate_summary")
    )
    star = StarFolders(spark, f"{output_root}/star", file_format)

    @cache
    def get_orders() -> DataFrame:
        return load_staged_orders(spark, staging_path, file_format)

    def run_gate() -> None:
        options = {
            "gate": gate,
            "file_format": file_format,
            "allow_empty": allow_empty,
            "preview": False,
        }
        # Write empty outputs too, or stale rows from the previous run would be treated as current.
        counts = run_quality_gate(
            spark,
            landing_pattern,
            staging_path,
            quarantine_path,
            replace_empty=True,
            **options,
        )
        create_literal_df(spark, [counts]).write.mode("overwrite").parquet(summary_path)

    def reconcile() -> None:
        input_count = spark.read.parquet(summary_path).first()["total"]
        outputs = star.read("fact_sales"), read_quarantine(
            spark, quarantine_path, file_format
        )
        fact_count, quarantine_count = run_concurrently(
            spark, [df.count for df in outputs]
        )
        if fact_count + quarantine_count != input_count:
            raise ReconciliationError(
                f"read {input_count} rows, but stored {fact_count} facts and quarantined {quarantine_count}"
            )

    stages = (
        run_gate,
        lambda: star.write_dimensions(get_orders()),
        lambda: star.write_fact(get_orders()),
        reconcile,
    )
    with scratch_scope():
        MarkerLedger(spark, f"{output_root}/_runs").run_steps(
            run_id, dict(zip(STAGES, stages)), stop_after
        )
    return star
