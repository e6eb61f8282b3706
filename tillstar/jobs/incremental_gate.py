"""Run the quality gate incrementally on new landing partitions."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.jobs.quality_gate import read_quarantine
from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.schemas import FEED_SCHEMAS, PARTITION_COLUMNS, INT, TEXT
from tillstar.sources.landing import (
    parse_partition_columns,
    list_partitions,
    read_landing,
)
from tillstar.sources.ledger import MarkerLedger
from tillstar.sources.tables import (
    Format,
    create_empty_df,
    read_table,
    table_writer,
    create_string_df,
)

STEPS = ("plan", "staging", "quarantine")

_LOADED_FOLDERS_SCHEMA = StructType().add("folder", TEXT).add("load_no", INT)
_ROW_COUNT_KEYS = ("staged_rows", "quarantined_rows")


class IncrementalQualityGate:
    """Loads each landing partition exactly once into `staging` and `quarantine` under an output root.

    A load first persists its list of partitions, so a restart resumes with the same ones. It then writes to a
    `load_no` subdirectory of each output, which a retried step overwrites. Order rows are never shuffled.

    By default each line of a file is one row. `multi_line` allows quoted values to span lines, and should only be set
    for partitions written by `write_landing`.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_root: str,
        output_root: str,
        gate: Gate = DEFAULT_GATE,
        *,
        multi_line: bool = False,
    ):
        self._spark = spark
        self._landing_root = landing_root
        self._gate = gate
        self._multi_line = multi_line
        self._ledger = MarkerLedger(spark, f"{output_root}/_loads")
        self._plans_path = f"{output_root}/loaded_folders"
        self.staging_path = f"{output_root}/staging"
        self.quarantine_path = f"{output_root}/quarantine"

    def run(self, stop_after: str | None = None) -> int | None:
        """Resume an interrupted load, or load new partitions. Return the load number, or None if nothing is new."""
        load_no = self._finished_loads() + 1
        run_id = f"load-{load_no}"
        # Partition paths are file metadata that Spark needs to plan any read. Only this load's paths are collected.
        partitions = sorted(
            row.folder
            for row in self._due(
                load_no, self._ledger.has_step(run_id, "plan")
            ).collect()
        )
        if not partitions:
            return None

        raw_df = read_landing(
            self._spark, self._landing_root, partitions, multi_line=self._multi_line
        )
        plan_df = create_string_df(self._spark, "folder", partitions)
        writers = {
            self._plans_path: table_writer(plan_df, Format.PARQUET),
            self.staging_path: table_writer(
                self._gate.staging_rows(raw_df, PARTITION_COLUMNS)
            ).partitionBy(*PARTITION_COLUMNS),
            self.quarantine_path: table_writer(self._gate.quarantine_rows(raw_df)),
        }
        writes = [
            partial(writer.save, f"{path}/load_no={load_no}")
            for path, writer in writers.items()
        ]
        self._ledger.run_steps(run_id, dict(zip(STEPS, writes)), stop_after)
        return load_no

    def report(self) -> DataFrame:
        """Return the `load_no` and the staged and quarantined row counts for each partition of a completed load."""
        completed_loads = self._finished_loads()
        plans = (
            self._plans()
            if completed_loads
            else create_empty_df(self._spark, _LOADED_FOLDERS_SCHEMA)
        )
        zero_counts = dict.fromkeys(_ROW_COUNT_KEYS, F.lit(0))
        dfs = [
            plans.withColumns(
                {
                    **parse_partition_columns(F.concat("folder", F.lit("/"))),
                    **zero_counts,
                }
            )
        ]
        if completed_loads:
            staged = read_table(
                self._spark, self.staging_path, FEED_SCHEMAS["raw_orders"]
            ).select(*PARTITION_COLUMNS)
            quarantined = read_quarantine(self._spark, self.quarantine_path)
            dfs.append(
                staged.fillna({"landing_channel": ""}).withColumn(
                    "staged_rows", F.lit(1)
                )
            )
            dfs.append(
                quarantined.withColumns(
                    {
                        **parse_partition_columns(F.col("source_file")),
                        "quarantined_rows": F.lit(1),
                    }
                )
            )
        grouped = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs
        ).groupBy(*PARTITION_COLUMNS)
        report = grouped.agg(
            F.max("load_no").alias("load_no"),
            *[F.sum(name).alias(name) for name in _ROW_COUNT_KEYS],
        )
        return report.filter(F.col("load_no") <= completed_loads)

    def _finished_loads(self) -> int:
        return len(self._ledger) // len(STEPS)

    def _plans(self) -> DataFrame:
        return read_table(
            self._spark, self._plans_path, _LOADED_FOLDERS_SCHEMA, Format.PARQUET
        )

    def _due(self, load_no: int, is_planned: bool) -> DataFrame:
        if is_planned:
            return self._plans().filter(F.col("load_no") == load_no)
        partitions = create_string_df(
            self._spark, "folder", list_partitions(self._spark, self._landing_root)
        )
        return (
            partitions.join(
                self._plans().filter(F.col("load_no") < load_no), "folder", "anti"
            )
            if load_no > 1
            else partitions
        )
