"""Test helpers for building and comparing DataFrames."""

import contextlib
import io
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.plans import catalog
from tillstar.schemas import FEED_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def day(number: int | None) -> date | None:
    """Convert a day number to a date, where day 1 is Monday, 1 January 2024."""
    return None if number is None else date(2024, 1, 1) + timedelta(number - 1)


def table(spark: SparkSession, rows, schema: str | StructType) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so that reading it does not start Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def raw_orders(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw order per dict of column overrides, starting from a valid default order."""
    defaults = (
        "a",
        "1",
        "7",
        "Lamp",
        "Home",
        "1",
        "online",
        "1",
        "10",
        "2024-01-01",
        day(1),
        "online",
    )
    schema = FEED_SCHEMAS["raw_orders"]
    return table(
        spark,
        [
            (dict(zip(schema.names, defaults)) | override).values()
            for override in overrides
        ],
        schema,
    )


def order(
    on: int | None = 1,
    price: float = 10,
    customer: int | str = 1,
    product: int = 7,
    quantity: int = 1,
) -> dict:
    """Return `raw_orders` overrides for the given day number, price, customer, product and quantity."""
    values = {
        "unit_price": price,
        "customer_id": customer,
        "product_id": product,
        "quantity": quantity,
    }
    return {name: str(value) for name, value in values.items()} | {
        "order_date": None if on is None else str(day(on))
    }


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, rounding doubles to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows: {unexpected[:4]}\n{len(missing)} missing rows: {missing[:4]}"
        )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def fetch_sql_rows(
    data_dir, query_name: str, outer_query: str = "FROM result"
) -> list[tuple]:
    """Run a catalog query's SQL in DuckDB on the tables in `data_dir` and return the rows.

    The query is exposed as the CTE `result`, which `outer_query` can select from.
    """
    with connect_duckdb(data_dir) as conn:
        return conn.execute(
            f"WITH result AS ({catalog.sql(query_name)}) {outer_query}"
        ).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir) -> None:
    """Assert that `result_df` has the same column names, types and rows as `sql` run on the tables in `data_dir`."""
    with connect_duckdb(data_dir) as conn:
        columns = conn.execute(f"DESCRIBE {sql}").fetchall()
        assert result_df.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in columns
        ]
        assert_same_rows(result_df, conn.execute(sql).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_data_files(directory) -> set[Path]:
    """List part files under `directory` recursively. Spark gives every file it writes a unique name."""
    return set(Path(directory).rglob("part-*"))


def write_files(root: Path, contents_by_path: dict[str, str]) -> None:
    for path, content in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
