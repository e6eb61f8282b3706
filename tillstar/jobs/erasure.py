"""Erase customers from stored tables while preserving sales totals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.customers.profiles import CHANGE_ORDER_COLUMNS, is_valid_update
from tillstar.functions.text import parse_int
from tillstar.jobs.nightly import ReconciliationError
from tillstar.operators.joins import LookupTable, join_null_safe
from tillstar.operators.keyed import last_per_key
from tillstar.schemas import RAW_ORDER_SCHEMA, QUARANTINE_SCHEMA
from tillstar.session import run_concurrently
from tillstar.sources.ledger import MarkerLedger
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.tables import (
    Format,
    create_literal_df,
    partition_writer,
    read_table,
    table_writer,
)

STEPS = ("prepare", "replace", "clear", "verify")

# Columns that link a sale to its customer.
IDENTIFYING_COLUMNS = ("customer_id", "customer_key")


@dataclass(frozen=True)
class CustomerTable:
    """A stored table with a `customer_id`, either numeric or a string parsed as in orders. CSV requires a schema.

    If `describes` is set, the table holds customer attributes and matching rows are deleted. Otherwise the rows are
    kept and their identifying columns are set to null. In that case `folders` may list the partition columns, so that
    only affected partitions are rewritten. `compact` is the `table_writer` option the table was stored with, and is
    also applied to the rewrite.
    """

    path: str
    file_format: Format = Format.PARQUET
    schema: StructType | None = None
    describes: bool = False
    folders: Sequence[str] = ()
    compact: bool = False

    def __post_init__(self):
        if self.describes and self.folders:
            raise ValueError(
                "a table that loses rows must be rewritten whole, or a folder could keep its last ones"
            )


def build_customer_tables(
    staging: str,
    quarantine: str,
    keyed_star: str,
    profiles_path: str,
    text_format: Format = Format.CSV,
    compact: bool = False,
) -> dict[str, CustomerTable]:
    """Return the standard tables: staging, quarantine, two `write_keyed_star` tables and the Parquet profile history.

    The keyed star tables are always compact; `compact` applies to the other three.
    """
    return {
        "staging_orders": CustomerTable(
            staging, text_format, RAW_ORDER_SCHEMA, compact=compact
        ),
        "quarantine_orders": CustomerTable(
            quarantine, text_format, QUARANTINE_SCHEMA, compact=compact
        ),
        "fact_sales_keyed": CustomerTable(f"{keyed_star}/fact_sales", compact=True),
        "dim_customer": CustomerTable(
            f"{keyed_star}/dim_customer", describes=True, compact=True
        ),
        "customer_profile_history": CustomerTable(
            profiles_path, describes=True, compact=compact
        ),
    }


def get_deleted_customers(updates: DataFrame) -> DataFrame:
    """Return the numeric `customer_id` of each customer whose latest valid profile change is a delete."""
    changes = updates.filter(is_valid_update()).select(
        "customer_id", *CHANGE_ORDER_COLUMNS, "change_type"
    )
    deletes = last_per_key(changes, ["customer_id"], CHANGE_ORDER_COLUMNS).filter(
        F.col("change_type") == "delete"
    )
    return deletes.select(parse_int(F.col("customer_id")).alias("customer_id")).dropna()


def erase_customers(
    tables: Mapping[str, CustomerTable],
    customers: DataFrame,
    journal_root: str,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Erase every `customer_id` in `customers` from `tables`. Return per-table counts, or None if stopped early.

    Each table's new contents are written to the journal before the table is overwritten, so an interrupted erasure
    loses no data and resumes when rerun. The journal copies are then cleared, and every table is read again to verify
    that no erased customer remains. Tables with no matching customers are not rewritten.
    """
    spark = customers.sparkSession
    ledger = MarkerLedger(spark, f"{journal_root}/_steps")
    run_id = f"erasure-{len(ledger) // len(STEPS) + 1}"
    with scratch_scope():
        ids_to_erase = customers.select(
            F.col("customer_id").alias("_number"), F.lit(True).alias("_erased")
        ).distinct()
        lookup = LookupTable(ids_to_erase, ["_number"])
        erasures = [
            _TableErasure(name, table, lookup, f"{journal_root}/{run_id}/{name}")
            for name, table in tables.items()
        ]
        reports = []

        def run_step(step: str) -> None:
            reports[:] = run_concurrently(
                spark, [getattr(erasure, step) for erasure in erasures]
            )

        ledger.run_steps(
            run_id, {step: partial(run_step, step) for step in STEPS}, stop_after
        )
    return (
        create_literal_df(spark, reports)
        if ledger.has_step(run_id, STEPS[-1])
        else None
    )


class _TableErasure:
    """Implements the erasure steps for a single table."""

    def __init__(
        self, name: str, table: CustomerTable, erasure_lookup: LookupTable, journal: str
    ):
        self._spark = erasure_lookup.table.sparkSession
        self._name = name
        self._table = table
        self._schema = table.schema
        self._erased = erasure_lookup
        self._copy = f"{journal}/rows"
        self._counts = f"{journal}/counts"

    def prepare(self) -> None:
        copy_to_journal = (
            self._copy_folders if self._table.folders else self._copy_whole
        )
        self._found = copy_to_journal(self._marked())
        create_literal_df(self._spark, [self._found]).write.parquet(
            self._counts, "overwrite"
        )

    def replace(self) -> None:
        table = self._table
        if self._found["erased_rows"]:
            rows = read_table(self._spark, self._copy, self._schema, Format.PARQUET)
            make_writer = (
                partial(partition_writer, folders=table.folders)
                if table.folders
                else table_writer
            )
            make_writer(
                rows, file_format=table.file_format, compact=table.compact
            ).save(table.path)

    def clear(self) -> None:
        self._spark.range(0).write.parquet(self._copy, "overwrite")

    def verify(self) -> dict[str, str | int]:
        totals = self._marked().agg(
            F.count("*"), F.count("_erased"), F.count_distinct("_number")
        )
        (row_count, unerased_count, customer_count), counts = (
            totals.first(),
            self._found,
        )
        expected_count = counts["rows_before"] - (
            counts["erased_rows"] if self._table.describes else 0
        )
        if unerased_count or row_count != expected_count:
            raise ReconciliationError(
                f"{self._name} has {row_count} rows for {expected_count}, {unerased_count} of erased customers"
            )
        return {
            "table_name": self._name,
            **counts,
            "rows_after": row_count,
            "customers_after": customer_count,
        }

    @cached_property
    def _found(self) -> dict[str, int]:
        """The row counts from `prepare`. They are read from the journal only when resuming after that step."""
        return self._spark.read.parquet(self._counts).first().asDict()

    def _copy_whole(self, rows: DataFrame) -> dict[str, int]:
        """Journal the whole table if any customer matches, and return the row counts observed during the scan."""
        # The probe stops at the first match. If there is none, it has scanned every row and its counts are complete.
        probe_df, observation = _observe_row_counts(rows)
        if probe_df.select("_erased").dropna().first():
            copy_df, observation = _observe_row_counts(rows)
            self._write_copy(
                copy_df.filter(F.isnull("_erased"))
                if self._table.describes
                else copy_df
            )
        return observation.get

    def _copy_folders(self, rows: DataFrame) -> dict[str, int]:
        """Journal the partitions that contain a matching customer, and return row counts for the whole table."""
        partition_columns = self._table.folders
        counts = rows.agg(*_row_count_aggregates()).first().asDict()
        if counts["erased_rows"]:
            self._write_copy(
                join_null_safe(
                    rows,
                    rows.filter("_erased").select(*partition_columns).distinct(),
                    partition_columns,
                    "semi",
                )
            )
        return counts

    def _write_copy(self, rows: DataFrame) -> None:
        is_retained = F.isnull("_erased")
        masked_columns = {
            name: F.when(is_retained, F.col(name))
            for name in IDENTIFYING_COLUMNS
            if name in rows.columns
        }
        rows = rows.withColumns(masked_columns).drop("_number", "_erased")
        table_writer(rows, Format.PARQUET, compact=True).save(self._copy)

    def _marked(self) -> DataFrame:
        table = self._table
        is_unpartitioned = not self._table.folders
        rows = read_table(
            self._spark,
            table.path,
            self._schema,
            table.file_format,
            recursiveFileLookup=is_unpartitioned,
        )
        self._schema = rows.schema
        customer_id = F.col("customer_id")
        is_string = ("customer_id", "string") in rows.dtypes
        return self._erased.add_to(
            rows.withColumn(
                "_number", parse_int(customer_id) if is_string else customer_id
            )
        )


def _row_count_aggregates() -> list[Column]:
    return [F.count("*").alias("rows_before"), F.count("_erased").alias("erased_rows")]


def _observe_row_counts(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` that collects `_row_count_aggregates` during the first action on the DataFrame."""
    observation = Observation()
    return rows.observe(observation, *_row_count_aggregates()), observation
