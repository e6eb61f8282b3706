"""Incrementally maintain staging, quarantine and the star schema to match a rebuild from non-recalled landing files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.jobs.fact_restatement import StoredFact
from tillstar.jobs.nightly import ReconciliationError
from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.schemas import INT, LONG, QUARANTINE_SCHEMA, STAR_SCHEMAS, TEXT
from tillstar.session import SMALL_FILE_SETTINGS, run_concurrently, default_settings
from tillstar.sources.batch_store import BatchStore
from tillstar.sources.landing import list_files, scan_files, split_glob
from tillstar.sources.ledger import MarkerLedger
from tillstar.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tillstar.sources.tables import (
    Format,
    create_empty_df,
    create_literal_df,
    read_table,
)
from tillstar.star.dimensions import build_date_dimension, build_store_dimension
from tillstar.star.orders import parse_orders

STEPS = ("plan", "gate", "star", "reconcile")
GATE_OUTPUTS = ("staging", "quarantine")
TABLES = (*GATE_OUTPUTS, *STAR_SCHEMAS)

# A run is either a load or a recall. Its file manifest records the run in which each file was loaded.
_FILES_SCHEMA = (
    StructType().add("source_file", TEXT).add("loaded_in", INT).add("run_no", INT)
)
_ROW_BALANCE_SCHEMA = StructType().add("rows", LONG)


class Warehouse:
    """Seven Parquet tables under one root. Each landing file is loaded exactly once and can later be recalled.

    Loads and recalls are numbered runs that execute one at a time. A run first persists its file manifest, and each
    step overwrites its own output, so an interrupted run can be resumed by rerunning it. Runs are incremental:
    only new files are read, and only the affected keys, dates and loads are written.
    """

    def __init__(self, spark: SparkSession, root: str, gate: Gate = DEFAULT_GATE):
        self._spark = spark
        self._root = root
        self._gate = gate
        self._ledger = MarkerLedger(spark, f"{root}/_runs")
        self._outlines = BatchStore(spark, f"{root}/calendar_and_stores")
        self._reconciled_facts: dict[int, int] = {}
        self.facts = StoredFact(spark, root)

    def load(self, landing_pattern: str, stop_after: str | None = None) -> int | None:
        """Validate new files and load them into the star schema. Return the run number, or None if no file is new."""
        run_no = self._finished_runs() + 1

        def find_new_files() -> DataFrame:
            new_files = list_files(self._spark, landing_pattern).join(
                self._files(run_no - 1), "source_file", "anti"
            )
            return new_files.withColumn("loaded_in", F.lit(run_no))

        def apply_quality_gate(files: DataFrame) -> None:
            # Collect only one nightly load's file names, which Spark needs on the driver to plan the read.
            file_names = [row.source_file for row in files.collect()]
            with default_settings(self._spark, SMALL_FILE_SETTINGS):
                landing_df = scan_files(
                    self._spark, split_glob(landing_pattern)[0], file_names
                )
                raw_df, (input_count,) = materialize_with_metrics(
                    landing_df, F.count("*")
                )
            outputs = self._gate.staging_rows(
                raw_df, ["source_file"]
            ), self._gate.quarantine_rows(raw_df)
            self._write(
                run_no,
                **dict(zip(GATE_OUTPUTS, outputs)),
                row_balance=create_literal_df(self._spark, [{"rows": input_count}]),
            )

        def load_facts(run_id: str, _files: DataFrame) -> None:
            self.facts.load(
                run_id, parse_orders(self._side("staging", run_no), "source_file")
            )

        return self._run(
            "load",
            find_new_files,
            lambda plan: self._write(run_no, files=plan),
            apply_quality_gate,
            load_facts,
            stop_after,
        )

    def recall(self, files: DataFrame, stop_after: str | None = None) -> int | None:
        """Permanently remove each `source_file` in `files` from all seven tables. Recalled files are never reloaded.

        Return the run number, or None if none of the files is in the warehouse.
        """
        run_no = self._finished_runs() + 1

        def find_files_to_recall() -> DataFrame:
            return self.loaded_files().join(files, "source_file", "semi")

        def get_affected_loads(recalled_files: DataFrame) -> list[int]:
            return [
                row.loaded_in
                for row in recalled_files.select("loaded_in").distinct().collect()
            ]

        def stage_recall(plan: DataFrame) -> None:
            recall_flags = plan.select("source_file", F.lit(True).alias("recalled"))
            for table in GATE_OUTPUTS:
                flagged = (
                    self._side(table, *get_affected_loads(plan))
                    .join(recall_flags, "source_file", "left")
                    .fillna(False, "recalled")
                )
                flagged.write.parquet(f"{self._root}/sorted_out/{table}", "overwrite")
            self._write(run_no, files=plan)

        def remove_recalled_rows(recalled_files: DataFrame) -> None:
            for load_no in get_affected_loads(recalled_files):
                is_retained = (F.col("run_no") == load_no) & ~F.col("recalled")
                self._write(
                    load_no,
                    **{
                        table: self._sorted_out(table, is_retained)
                        for table in GATE_OUTPUTS
                    },
                )
            removed_count = sum(
                self._sorted_out(table, F.col("recalled")).count()
                for table in GATE_OUTPUTS
            )
            self._write(
                run_no,
                row_balance=create_literal_df(self._spark, [{"rows": -removed_count}]),
            )

        return self._run(
            "recall",
            find_files_to_recall,
            stage_recall,
            remove_recalled_rows,
            self.facts.recall,
            stop_after,
        )

    def loaded_files(self) -> DataFrame:
        """Return each `source_file` currently in the warehouse and the run that loaded it (`loaded_in`)."""
        manifest_counts = (
            self._files(self._finished_runs())
            .groupBy("source_file", "loaded_in")
            .count()
        )
        return manifest_counts.filter(F.col("count") == 1).drop("count")

    def read(self, table: str) -> DataFrame:
        """Read one of `TABLES`. Staging and quarantine include each row's `source_file`."""
        schema = STAR_SCHEMAS.get(table, QUARANTINE_SCHEMA)
        if not self._finished_runs():
            return create_empty_df(self._spark, schema)
        return self._stored(table).select(schema.names)

    def report(self, with_last_run: bool = True) -> DataFrame:
        """Return the `row_count` and the last run's `added_rows` and `removed_rows` for each `table_name`.

        An updated row counts as both added and removed. Both counts are 0 if `with_last_run` is False.
        """
        metrics = {
            "row_count": F.col("held"),
            "added_rows": F.col("sign"),
            "removed_rows": -F.col("sign"),
        }
        agg_exprs = [
            F.zeroifnull(F.sum(F.greatest(value, F.lit(0)))).alias(name)
            for name, value in metrics.items()
        ]
        # A single query would replan all seven tables after each stage and hold all their broadcasts at once.
        table_counts = [
            self._tally(table, with_last_run).agg(
                F.lit(table).alias("table_name"), *agg_exprs
            )
            for table in TABLES
        ]
        return create_literal_df(
            self._spark, [df.first().asDict() for df in table_counts]
        )

    def _tally(self, table: str, with_last_run: bool) -> DataFrame:
        """Return partial counts of a table's rows (`held`) and the last run's changes (`sign`, negative if removed)."""
        run_no = self._finished_runs()
        if not with_last_run:
            return self._held(table).withColumn("sign", F.lit(0))
        if run_no == 1:
            return self._held(table).withColumn("sign", F.col("held"))
        if table in GATE_OUTPUTS and self._ledger.has_step(f"load-{run_no}", "plan"):
            is_new = F.col("run_no") == run_no
            return self._stored(table).select(
                F.lit(1).alias("held"), is_new.cast("int").alias("sign")
            )
        return self._held(table).unionByName(
            self._last_difference(table), allowMissingColumns=True
        )

    def _held(self, table: str) -> DataFrame:
        """Return `held` values that sum to a table's row count, reusing the reconciled fact count if it is cached."""
        fact_count = self._reconciled_facts.get(self._finished_runs())
        if table == "fact_sales" and fact_count is not None:
            return create_literal_df(self._spark, [{"held": fact_count}])
        return self.read(table).select(F.lit(1).alias("held"))

    def _last_difference(self, table: str) -> DataFrame:
        """Return the last run's net count change per row as `sign`. For staging and quarantine, only removals count."""
        if table in GATE_OUTPUTS:
            return self._sorted_out(table, F.col("recalled")).select(
                F.lit(-1).alias("sign")
            )
        before, after = self._last_revision(table)
        signed = before.withColumn("sign", F.lit(-1)).unionByName(
            after.withColumn("sign", F.lit(1))
        )
        return (
            signed.groupBy(STAR_SCHEMAS[table].names)
            .agg(F.sum("sign").alias("sign"))
            .select("sign")
        )

    def _run(
        self,
        kind: str,
        find_files: Callable[[], DataFrame],
        write_plan: Callable[[DataFrame], None],
        gate: Callable[[DataFrame], None],
        update_facts: Callable[[str, DataFrame], None],
        stop_after: str | None,
    ) -> int | None:
        run_no = self._finished_runs() + 1
        run_id = f"{kind}-{run_no}"
        plan = None
        if not self._ledger.has_step(run_id, "plan"):
            with default_settings(self._spark, SMALL_FILE_SETTINGS):
                plan = materialize(find_files())
            if plan.first() is None:
                return None

        def read_manifest() -> DataFrame:
            return self._files(run_no).filter(F.col("run_no") == run_no)

        def update_star_schema() -> None:
            update_facts(run_id, read_manifest())
            self._revise_calendar_and_stores(run_id)

        with scratch_scope():
            steps = (
                partial(write_plan, plan),
                lambda: gate(read_manifest()),
                update_star_schema,
                partial(self._reconcile, run_no),
            )
            self._ledger.run_in_turn(run_id, dict(zip(STEPS, steps)), stop_after)
        return run_no

    def _revise_calendar_and_stores(self, run_id: str) -> None:
        """Update the fact counts per store and date, then rebuild the date and store dimensions from them."""
        if run_id in self._outlines:
            return
        count_delta = (
            F.when(F.col("change") == "delete", -1).otherwise(1).alias("facts")
        )
        counts = self.facts.last_received().select(
            "store_id", "order_date", count_delta
        )
        with self._outlines.new_batch(run_id) as batch:
            if batch.previous:
                counts = counts.union(batch.previous.read("store_days"))
            totals = counts.groupBy("store_id", "order_date").agg(
                F.sum("facts").alias("facts")
            )
            store_days = batch.replace("store_days", totals.filter(F.col("facts") > 0))
            dimensions = {
                "dim_date": build_date_dimension(store_days),
                "dim_store": build_store_dimension(store_days),
            }
            run_concurrently(
                self._spark,
                [
                    partial(batch.replace, *dimension)
                    for dimension in dimensions.items()
                ],
            )

    def _reconcile(self, run_no: int) -> None:
        (input_count,) = (
            self._table("row_balance", _ROW_BALANCE_SCHEMA).agg(F.sum("rows")).first()
        )
        fact_count, quarantine_count = (
            self._stored(table).count() for table in ("fact_sales", "quarantine")
        )
        if fact_count + quarantine_count != input_count:
            raise ReconciliationError(
                f"read {input_count} rows, but stored {fact_count} facts and quarantined {quarantine_count}"
            )
        self._reconciled_facts = {run_no: fact_count}

    def _stored(self, table: str) -> DataFrame:
        if table in GATE_OUTPUTS:
            return self._table(
                table, StructType([*QUARANTINE_SCHEMA]).add("run_no", INT)
            )
        stored_table = self._keepers().get(table)
        return (
            stored_table.read() if stored_table else self._outlines.latest.read(table)
        )

    def _last_revision(self, table: str) -> tuple[DataFrame, DataFrame]:
        """Return before and after snapshots of the part of a star table affected by the last run."""
        if table in self._keepers():
            return self._keepers()[table].last_revision()
        latest = self._outlines.latest
        return (
            latest.previous.read(table)
            if latest.previous
            else latest.read(table).limit(0)
        ), latest.read(table)

    def _keepers(self) -> dict:
        return {
            "dim_product": self.facts.products,
            "dim_customer": self.facts.customers,
            "fact_sales": self.facts,
        }

    def _side(self, table: str, *run_numbers: int) -> DataFrame:
        return self._stored(table).filter(F.col("run_no").isin(*run_numbers))

    def _sorted_out(self, table: str, condition: Column) -> DataFrame:
        return (
            self._spark.read.parquet(f"{self._root}/sorted_out/{table}")
            .filter(condition)
            .select(QUARANTINE_SCHEMA.names)
        )

    def _files(self, last_run: int) -> DataFrame:
        manifest = (
            self._table("files", _FILES_SCHEMA)
            if last_run
            else create_empty_df(self._spark, _FILES_SCHEMA)
        )
        return manifest.filter(F.col("run_no") <= last_run)

    def _finished_runs(self) -> int:
        return len(self._ledger) // len(STEPS)

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self._spark, f"{self._root}/{name}", schema, Format.PARQUET)

    def _write(self, run_no: int, **tables: DataFrame) -> None:
        """Overwrite the `run_no` partition of each given table."""
        dfs_by_path = {
            f"{self._root}/{name}/run_no={run_no}": df for name, df in tables.items()
        }
        run_concurrently(
            self._spark,
            [
                partial(df.write.parquet, path, "overwrite")
                for path, df in dfs_by_path.items()
            ],
        )
