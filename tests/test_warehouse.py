"""Tests for nightly loads, file recalls and customer erasure, using small hand-computed datasets."""

from datetime import datetime
from uuid import NAMESPACE_OID, uuid5

import duckdb
import pytest

from tests.odd_tables import HEADER
from tests.support import assert_same_rows, list_data_files, day, table, write_files
from tillstar.jobs import erasure, fact_restatement
from tillstar.jobs import warehouse as warehouse_job
from tillstar.jobs.erasure import CustomerTable, erase_customers
from tillstar.jobs.nightly import ReconciliationError
from tillstar.jobs.warehouse import STEPS, TABLES, Warehouse
from tillstar.sources.tables import Format, read_table, create_string_df, write_table

LATE_FILE = "date=2/channel=web/orders.csv"
LANDING_FILES = {
    "date=1/channel=web/orders.csv": [
        "a,1,7,,,1,,1,60,2024-01-02",
        "b,1,7,,,1,,1,60,2024-01-04",
        "bad,1,0,,,1",
    ],
    LATE_FILE: [
        "c,2,7,,,2,,1,50,2024-01-01",
        "a,1,7,,,1,,1,60,2024-01-02",
        "d,3,8,,,1",
        "bad,1,0,,,1",
    ],
}


def land(root, *names: str) -> str:
    write_files(
        root / "landing",
        {name: "\n".join([HEADER, *LANDING_FILES[name]]) for name in names},
    )
    return f"{root}/landing/date=*/channel=*/orders.csv"


def versions(warehouse: Warehouse):
    return warehouse.read("fact_sales").select("order_id", "product_sk", "customer_sk")


def test_late_file_load_and_recall_recover_from_crash_at_every_step(
    spark, tmp_path, cut_off, condense_often
):
    def run_with_crashes(run) -> None:
        for step in STEPS:
            with cut_off():
                run()
            run(stop_after=step)
        files = list_data_files(tmp_path / "out")
        assert run() is None and list_data_files(tmp_path / "out") == files

    warehouse = Warehouse(spark, f"{tmp_path}/out")
    warehouse.load(land(tmp_path, min(LANDING_FILES)))
    initial_snapshot = {name: warehouse.read(name).collect() for name in TABLES}
    assert_same_rows(versions(warehouse), [("a", 1, 1), ("b", 1, 2)])

    pattern = land(tmp_path, LATE_FILE)
    run_with_crashes(lambda **kwargs: warehouse.load(pattern, **kwargs))
    assert_same_rows(
        versions(warehouse),
        [("c", 1, 1), ("a", 2, 1), ("a", 2, 1), ("b", 2, 1), ("d", None, None)],
    )
    counts = [
        (5, 3, 0),
        (2, 1, 0),
        (4, 1, 0),
        (2, 1, 0),
        (3, 3, 1),
        (3, 3, 2),
        (5, 5, 2),
    ]
    assert_same_rows(
        warehouse.report(),
        [(name, *table_counts) for name, table_counts in zip(TABLES, counts)],
    )

    run_with_crashes(
        lambda **kwargs: warehouse.recall(
            create_string_df(spark, "source_file", [LATE_FILE]), **kwargs
        )
    )
    reverted = [
        (name, total - added + removed, removed, added)
        for name, (total, added, removed) in zip(TABLES, counts)
    ]
    assert_same_rows(warehouse.report(), reverted)
    assert warehouse.load(pattern) is None
    for name, rows in initial_snapshot.items():
        assert_same_rows(warehouse.read(name), rows)

    warehouse.recall(warehouse.loaded_files())
    assert [row.row_count for row in warehouse.report().collect()] == [0] * len(TABLES)


def test_unfinished_load_blocks_recall_and_missing_row_fails_reconciliation(
    spark, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    warehouse.load(land(tmp_path, min(LANDING_FILES)))
    pattern = land(tmp_path, LATE_FILE)
    warehouse.load(pattern, stop_after="gate")
    with pytest.raises(RuntimeError, match="cut off"):
        warehouse.recall(warehouse.loaded_files())
    spark.range(0).write.parquet(f"{tmp_path}/out/quarantine/run_no=2", "overwrite")
    with pytest.raises(
        ReconciliationError, match="read 7 rows, but stored 5 facts and quarantined 1"
    ):
        warehouse.load(pattern)


def test_resumed_load_skips_file_listing_and_report_scans_staging_once(
    spark, tmp_path, monkeypatch, rows_read
):
    # Synthetic rows: a duplicated order, one with no date and unparseable ids, and one with no order id.
    duplicate = "a,1,7,,,1,,1,60,2024-01-02"
    malformed = "b,x,7,,,y"
    missing_id = ",1,7,,,1"
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    pattern = f"{tmp_path}/landing/*/orders.csv"
    write_files(
        tmp_path / "landing",
        {"monday/orders.csv": "\n".join([HEADER, duplicate, duplicate, malformed])},
    )
    warehouse.load(pattern, stop_after="gate")
    with monkeypatch.context() as patch:
        patch.setattr(
            warehouse_job,
            "list_files",
            lambda *_: pytest.fail("the landing area was listed again"),
        )
        assert warehouse.load(pattern) == 1

    staging_rows_read = rows_read(warehouse_job, tmp_path / "out/staging")
    fact_rows_read = rows_read(fact_restatement, warehouse.facts.path)
    row_counts = dict(zip(TABLES, (3, 0, 1, 1, 2, 2, 3)))
    assert_same_rows(
        warehouse.report(),
        [(name, count, count, 0) for name, count in row_counts.items()],
    )
    assert (staging_rows_read.value, fact_rows_read.value) == (3, 0)

    write_files(
        tmp_path / "landing", {"tuesday/orders.csv": "\n".join([HEADER, missing_id])}
    )
    Warehouse(spark, f"{tmp_path}/out").load(pattern)
    staging_rows_read.value = 0
    unchanged = [
        (name, count, 0, 0)
        for name, count in row_counts.items()
        if name != "quarantine"
    ]
    assert_same_rows(warehouse.report(), [*unchanged, ("quarantine", 1, 1, 0)])
    assert staging_rows_read.value == 3
    assert_same_rows(
        warehouse.report(with_last_run=False), [*unchanged, ("quarantine", 1, 0, 0)]
    )


def test_erasure_removes_customer_from_all_files_despite_crash_at_every_step(
    spark, tmp_path, cut_off
):
    text_df = table(
        spark,
        [("a", "007"), ("b", " 7"), ("c", "7.0"), ("d", "8")],
        "order_id string, customer_id string",
    )
    facts = table(
        spark,
        [(7, "k7", 1), (8, "k8", 1), (8, "k8", 2)],
        "customer_id int, customer_key string, day int",
    )
    history = table(
        spark,
        [(7, day(1)), (7, day(2)), (8, day(1)), (None, None)],
        "customer_id int, valid_from date",
    )
    write_table(text_df, f"{tmp_path}/text")
    facts.write.partitionBy("day").parquet(f"{tmp_path}/facts")
    history.write.parquet(f"{tmp_path}/history")
    tables = {
        "text": CustomerTable(f"{tmp_path}/text", Format.CSV, text_df.schema),
        "facts": CustomerTable(f"{tmp_path}/facts", folders=["day"]),
        "history": CustomerTable(f"{tmp_path}/history", describes=True),
    }
    unaffected_files = list_data_files(tmp_path / "facts/day=2")

    def erase(stop_after=None):
        return erase_customers(
            tables,
            table(spark, [(7,), (None,)], "customer_id int"),
            f"{tmp_path}/log",
            stop_after,
        )

    for step in erasure.STEPS:
        with cut_off():
            erase()
        report = erase(step)
    assert_same_rows(
        report, [("text", 4, 2, 4, 1), ("facts", 3, 1, 3, 1), ("history", 4, 2, 2, 1)]
    )
    stored_text_df = read_table(spark, f"{tmp_path}/text", text_df.schema)
    assert_same_rows(
        stored_text_df, [("a", None), ("b", None), ("c", "7.0"), ("d", "8")]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/facts"),
        [(None, None, 1), (8, "k8", 1), (8, "k8", 2)],
    )
    assert list_data_files(tmp_path / "facts/day=2") == unaffected_files
    count_query = f"SELECT count(customer_id) FROM read_parquet('{tmp_path}/**/*.parquet', union_by_name = true)"
    assert duckdb.sql(count_query).fetchall() == [(3,)]

    files = {name: list_data_files(tmp_path / name) for name in tables}
    assert {row.erased_rows for row in erase().collect()} == {0}
    assert {name: list_data_files(tmp_path / name) for name in tables} == files


def test_erasure_scans_table_once_for_journal_and_once_for_verification(
    spark, tmp_path, rows_read
):
    sales = spark.range(400, numPartitions=4).selectExpr(
        "id AS order_id", "int(id % 10) AS customer_id"
    )
    write_table(sales, f"{tmp_path}/sales", Format.PARQUET)
    args = {"sales": CustomerTable(f"{tmp_path}/sales")}, table(
        spark, [(7,)], "customer_id int"
    )
    sales_rows_read = rows_read(erasure, tmp_path / "sales")
    assert_same_rows(
        erase_customers(*args, f"{tmp_path}/log"), [("sales", 400, 40, 400, 9)]
    )
    assert 2 * 400 <= sales_rows_read.value < 3 * 400

    sales_rows_read.value = 0
    assert_same_rows(
        erase_customers(*args, f"{tmp_path}/log"), [("sales", 400, 0, 400, 9)]
    )
    assert sales_rows_read.value == 2 * 400


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("wanted", [[7, 7, None], []], ids=["somebody", "nobody"])
def test_erasure_report_handles_null_ids_duplicate_ids_and_empty_tables(
    spark, tmp_path, wanted
):
    ids_by_table = {
        "last": [None, None, 8, 8, 7],
        "all": [7, 7],
        "none": [8, None, 8, 9],
        "empty": [],
    }
    expected = []
    for name, ids in ids_by_table.items():
        table(spark, zip(ids), "customer_id int").write.parquet(f"{tmp_path}/{name}")
        remaining = [
            customer_id
            for customer_id in ids
            if customer_id is None or customer_id not in wanted
        ]
        expected.append(
            (
                name,
                len(ids),
                len(ids) - len(remaining),
                len(remaining),
                len(set(remaining) - {None}),
            )
        )
    tables = {
        name: CustomerTable(f"{tmp_path}/{name}", describes=True)
        for name in ids_by_table
    }
    assert_same_rows(
        erase_customers(
            tables, table(spark, zip(wanted), "customer_id int"), f"{tmp_path}/log"
        ),
        expected,
    )


def test_erasure_compresses_journal_and_preserves_table_compression(spark, tmp_path):
    # Synthetic value with every character that requires CSV quoting.
    note = ' a "b",\\\né '
    df = table(
        spark,
        [(note, "7", 1), (note, "8", 1)],
        "note string, customer_id string, day int",
    ).coalesce(1)
    write_table(df, f"{tmp_path}/plain")
    write_table(df, f"{tmp_path}/compact", compact=True)
    df.write.partitionBy("day").parquet(f"{tmp_path}/by_day", compression="zstd")
    tables = {
        "plain": CustomerTable(f"{tmp_path}/plain", Format.CSV, df.schema),
        "compact": CustomerTable(
            f"{tmp_path}/compact", Format.CSV, df.schema, compact=True
        ),
        "by_day": CustomerTable(f"{tmp_path}/by_day", folders=["day"], compact=True),
    }
    args = tables, table(spark, [(7,)], "customer_id int"), f"{tmp_path}/log"

    def get_extensions(folder: str) -> set[str]:
        return {
            path.name.rpartition("c000")[2]
            for path in list_data_files(tmp_path / folder)
        }

    erase_customers(*args, stop_after="prepare")
    assert [get_extensions(f"log/erasure-1/{name}/rows") for name in tables] == [
        {".zstd.parquet"}
    ] * 3
    erase_customers(*args)
    assert [get_extensions(name) for name in tables] == [
        {".csv"},
        {".csv.gz"},
        {".zstd.parquet"},
    ]
    for spec in tables.values():
        assert_same_rows(
            read_table(spark, spec.path, spec.schema, spec.file_format),
            [(note, None, 1), (note, "8", 1)],
        )


def test_erasure_job_output_is_smaller_than_raw_order_csv(ask, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tillstar.plans.customers.queries.scratch_folder", lambda *_: str(tmp_path)
    )
    orders = [
        {"order_id": str(uuid5(NAMESPACE_OID, str(n))), "customer_id": str(n % 1000)}
        for n in range(10_000)
    ]
    report = ask(
        "customer_erasure_job",
        *orders,
        customer_updates=[(1, "7", "delete", datetime(2024, 1, 1))],
    )
    expected_sales = [
        (name, 10_000, 10, 10_000, 999)
        for name in ("staging_orders", "fact_sales_keyed")
    ]
    expected_empty = [
        (name, 0, 0, 0, 0) for name in ("quarantine_orders", "customer_profile_history")
    ]
    assert_same_rows(
        report, [*expected_sales, *expected_empty, ("dim_customer", 1000, 1, 999, 999)]
    )
    lines = [
        f"{order['order_id']},{order['customer_id']},7,Lamp,Home,1,online,1,10,2024-01-01"
        for order in orders
    ]
    assert sum(path.stat().st_size for path in list_data_files(tmp_path)) < sum(
        map(len, lines)
    )
