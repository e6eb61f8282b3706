"""Tests for batch job outputs and rerun behavior."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.odd_tables import HEADER
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    order,
    raw_orders,
    fetch_sql_rows,
    table,
    write_files,
)
from tillstar.jobs.checks import ForeignKey, run_key_checks, run_rules
from tillstar.jobs.nightly import ReconciliationError, run_nightly
from tillstar.jobs.publish import publish_star
from tillstar.jobs.quality_gate import read_quarantine, read_staging, run_quality_gate
from tillstar.jobs.quarantine_repair import run_quarantine_repair
from tillstar.jobs.star_schema import StarFolders, run_star_schema, write_keyed_star
from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.quality.values import build_value_rules
from tillstar.schemas import STAR_SCHEMAS
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Format, write_table
from tillstar.star.orders import get_accepted_orders

LANDING_FILE = "date=2024-01-01/channel=online/orders.csv"

# Synthetic orders: two valid lines sharing an order ID, then a malformed product ID, an unknown one, and a truncated line.
VALID_LINES = [
    "a,1,7, Lamp ,Home,1,online,2,60,2024-01-01",
    "a,1,7,Lamp,Home,2,online,two,55,2024-01-03",
]
INVALID_LINES = [
    "b,2, 7,Lamp,Home,1,online,1,10,2024-01-01",
    "c,2,501,Lamp,Home,1,online,1,10,2024-01-01",
    "d,3,7",
]


def land(root, lines) -> str:
    write_files(root, {f"landing/{LANDING_FILE}": "\n".join([HEADER, *lines])})
    return f"{root}/landing/date=*/channel=*/orders.csv"


def gate(spark, root, lines, **options) -> dict[str, int]:
    return run_quality_gate(
        spark, land(root, lines), f"{root}/staging", f"{root}/quarantine", **options
    )


def read_stored_order_ids(spark, root) -> tuple[str, str]:
    output_dfs = read_staging(spark, f"{root}/staging"), read_quarantine(
        spark, f"{root}/quarantine"
    )
    return tuple(
        "".join(sorted(row.order_id for row in df.collect())) for df in output_dfs
    )


def test_gate_counts_previews_and_splits_rows(spark, tmp_path, capsys):
    assert gate(spark, tmp_path, VALID_LINES + INVALID_LINES) == {
        "total": 5,
        "null_order_id": 0,
        "null_customer_id": 0,
        "null_product_id": 0,
        "null_store_id": 1,
        "duplicate_order_ids": 1,
        "invalid_product_ids": 2,
        "passed": 2,
        "failed": 3,
    }
    assert "order_id: string" in capsys.readouterr().out
    (staging_file,), (quarantine_file,) = list_data_files(
        tmp_path / "staging"
    ), list_data_files(tmp_path / "quarantine")
    assert staging_file.read_text().splitlines() == [
        HEADER,
        VALID_LINES[0].replace(" ", ""),
        VALID_LINES[1],
    ]
    assert quarantine_file.read_text().splitlines()[:2] == [
        f"{HEADER},source_file",
        f"{INVALID_LINES[0]},{LANDING_FILE}",
    ]


def test_gate_output_matches_counts_after_source_change_and_cache_eviction(
    spark, tmp_path
):
    class FaultInjectingGate(Gate):
        def staging_rows(self, df):
            land(tmp_path, INVALID_LINES + INVALID_LINES)
            spark.catalog.clearCache()
            return super().staging_rows(df)

    counts = gate(
        spark, tmp_path, VALID_LINES + INVALID_LINES, gate=FaultInjectingGate()
    )
    assert (counts["passed"], counts["failed"]) == (2, 3)
    assert read_stored_order_ids(spark, tmp_path) == ("aa", "bcd")


@pytest.mark.parametrize(
    ("lines", "replace_empty", "expected"),
    [
        (VALID_LINES[:1], False, ("a", "bcd")),
        (INVALID_LINES[:1], False, ("aa", "b")),
        (VALID_LINES[:1], True, ("a", "")),
    ],
)
def test_empty_output_does_not_overwrite_previous_output_by_default(
    spark, tmp_path, lines, replace_empty, expected
):
    gate(spark, tmp_path, VALID_LINES + INVALID_LINES)
    gate(spark, tmp_path, lines, replace_empty=replace_empty)
    assert read_stored_order_ids(spark, tmp_path) == expected


@pytest.mark.parametrize(
    ("settings", "accepted"),
    [
        (DEFAULT_GATE, ["1", "7", "500"]),
        (Gate(last_product_id=7), ["1", "7"]),
        (Gate(last_product_id=5_000_000), ["1", "7", "500", "501"]),
        (Gate(exact_spelling=False), ["1", "7", "500", "007", " 7", "+7"]),
    ],
)
def test_gate_settings_control_product_id_validation(spark, settings, accepted):
    raw_ids = ["1", "7", "500", "501", "0", "007", " 7", "+7", "7.0", "", None]
    orders_df = raw_orders(spark, *[{"product_id": raw_id} for raw_id in raw_ids])
    assert sorted(
        row.product_id for row in settings.passed(orders_df).collect()
    ) == sorted(accepted)


@pytest.mark.parametrize("stop_after", ["decide", "staging", None])
def test_quarantine_repair_moves_row_exactly_once(spark, tmp_path, stop_after):
    gate(spark, tmp_path, VALID_LINES + INVALID_LINES)
    paths = [f"{tmp_path}/{name}" for name in ("staging", "quarantine", "journal")]
    run_quarantine_repair(spark, *paths, stop_after=stop_after)
    run_quarantine_repair(spark, *paths)
    assert read_stored_order_ids(spark, tmp_path) == ("aab", "cd")
    assert {row.product_id for row in read_staging(spark, paths[0]).collect()} == {"7"}


@pytest.mark.parametrize("file_format", Format)
def test_star_job_writes_all_tables(spark, tmp_path, odd_dir, odd_orders, file_format):
    write_table(
        DEFAULT_GATE.staging_rows(odd_orders), f"{tmp_path}/staging", file_format
    )
    counts = run_star_schema(
        spark, f"{tmp_path}/staging", f"{tmp_path}/star", file_format=file_format
    )
    for name in STAR_SCHEMAS:
        expected = fetch_sql_rows(odd_dir, name)
        assert_same_rows(
            StarFolders(spark, f"{tmp_path}/star", file_format).read(name), expected
        )
        assert counts[name] == len(expected)


def test_star_job_overwrites_tables_and_can_drop_duplicates_and_undated_orders(
    spark, tmp_path
):
    write_table(
        DEFAULT_GATE.staging_rows(raw_orders(spark, {}, {}, {"order_date": "soon"})),
        f"{tmp_path}/staging",
    )
    paths = f"{tmp_path}/staging", f"{tmp_path}/star"
    assert run_star_schema(spark, *paths)["fact_sales"] == 3
    assert run_star_schema(
        spark, *paths, drop_copies=True, drop_undated=True
    ) == dict.fromkeys(STAR_SCHEMAS, 1)
    assert StarFolders(spark, paths[1]).read("fact_sales").count() == 1


def test_fact_version_keys_match_exactly_one_dimension_row(spark, tmp_path, odd_orders):
    facts = write_keyed_star(get_accepted_orders(odd_orders), str(tmp_path)).collect()
    for name in ("product", "customer"):
        dim_keys = [
            row[f"{name}_key"]
            for row in spark.read.parquet(f"{tmp_path}/dim_{name}").collect()
        ]
        assert {
            dim_keys.count(fact[f"{name}_key"]) for fact in facts if fact[f"{name}_key"]
        } == {1}


def test_version_keys_are_excluded_from_joins_and_clustered_in_output(
    spark, tmp_path, monkeypatch, either_join
):
    def hash_key(natural_key: int, start_day: int) -> str:
        return sha256(f"{natural_key}|{day(start_day)}".encode()).hexdigest()

    joined_dtypes = set()
    real_materialize = materialize
    monkeypatch.setattr(
        "tillstar.sources.scratch.materialize",
        lambda df: joined_dtypes.update(df.dtypes) or real_materialize(df),
    )
    orders = [
        order(1, 60, 2),
        order(1, 60, 1),
        order(2, 60, 2),
        order(3, 5, 2),
        order(3, 5, "x"),
    ]
    # An undated order creates a version with a null start date, which has no version key.
    orders += [order(None, 0, 3), order(3, 5, 3)]
    facts_df = write_keyed_star(
        get_accepted_orders(raw_orders(spark, *orders).coalesce(1)), str(tmp_path)
    )
    matched = [
        (2, hash_key(2, 1), hash_key(7, 1)),
        (1, hash_key(1, 1), hash_key(7, 1)),
        (2, hash_key(2, 2), hash_key(7, 1)),
        (2, hash_key(2, 2), hash_key(7, 3)),
    ]
    unmatched = [
        (None, None, hash_key(7, 3)),
        (3, None, None),
        (3, None, hash_key(7, 3)),
    ]
    assert_same_rows(
        facts_df.select("customer_id", "customer_key", "product_key"),
        matched + unmatched,
    )
    assert {dtype for _, dtype in joined_dtypes} == {"int", "date"}
    for path in list_data_files(tmp_path / "fact_sales"):
        customer_ids = pq.read_table(path)["customer_id"].drop_null().to_pylist()
        assert customer_ids == sorted(customer_ids)


def test_nightly_run_skips_completed_stages_on_resume(spark, tmp_path):
    pattern = land(tmp_path, VALID_LINES + INVALID_LINES)
    output_dir = tmp_path / "output"
    run_nightly(spark, pattern, str(output_dir), "monday", stop_after="dimensions")
    files_before = list_data_files(output_dir)
    assert not (output_dir / "star/fact_sales").exists()

    facts_df = run_nightly(spark, pattern, str(output_dir), "monday").read("fact_sales")
    assert files_before < list_data_files(output_dir)
    assert_same_rows(
        facts_df.select("product_sk", "customer_sk", "total_amount"),
        [(1, 1, 120.0), (2, 1, None)],
    )


def test_nightly_run_without_valid_rows_does_not_reuse_stale_staging_data(
    spark, tmp_path
):
    run_nightly(
        spark,
        land(tmp_path, VALID_LINES),
        f"{tmp_path}/output",
        "monday",
        stop_after="gate",
    )
    assert (
        run_nightly(
            spark, land(tmp_path, INVALID_LINES), f"{tmp_path}/output", "tuesday"
        )
        .read("fact_sales")
        .isEmpty()
    )


def test_nightly_run_fails_before_overwriting_when_glob_matches_no_files(
    spark, tmp_path
):
    pattern = land(tmp_path, VALID_LINES)
    output_dir = tmp_path / "output"
    run_nightly(spark, pattern, str(output_dir), "monday", stop_after="gate")
    files_before = list_data_files(output_dir)
    with pytest.raises(FileNotFoundError):
        run_nightly(
            spark,
            pattern.replace("orders.csv", "order.csv"),
            str(output_dir),
            "tuesday",
        )
    assert list_data_files(output_dir) == files_before


def test_nightly_run_fails_reconciliation_on_extra_rows(spark, tmp_path):
    pattern = land(tmp_path, VALID_LINES + INVALID_LINES)
    output_dir = tmp_path / "output"
    run_nightly(spark, pattern, str(output_dir), "monday", stop_after="gate")
    write_files(output_dir, {"staging/stray.csv": f"{HEADER}\n{VALID_LINES[1]}\n"})
    with pytest.raises(
        ReconciliationError, match="read 5 rows, but stored 3 facts and quarantined 3"
    ):
        run_nightly(spark, pattern, str(output_dir), "monday")


def test_publish_replaces_catalog_tables_only_if_all_tables_load(spark, tmp_path):
    def build_star(lines, run_id):
        return run_nightly(spark, land(tmp_path, lines), f"{tmp_path}/output", run_id)

    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    publish_star(build_star(VALID_LINES[:1], "monday"), f"{tmp_path}/warehouse", "shop")
    assert {
        name: spark.table(f"shop.{name}").schema for name in STAR_SCHEMAS
    } == STAR_SCHEMAS
    assert spark.table("shop.fact_sales").count() == 1

    star = build_star(VALID_LINES, "tuesday")
    publish_star(star, f"{tmp_path}/warehouse", "shop")
    assert spark.table("shop.fact_sales").count() == 2

    corrupt_files = {
        "fact_sales/more.csv": "header\nz,1,1,1,,1,1,1,web\n",
        "dim_store/more.csv": "header\nEly,East,x,Ely\n",
    }
    write_files(tmp_path / "output/star", corrupt_files)
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        publish_star(star, f"{tmp_path}/warehouse", "shop")
    assert spark.table("shop.fact_sales").count() == 2


def test_publish_fails_reconciliation_on_missing_rows(spark, tmp_path, monkeypatch):
    def write_empty_table(df, path, file_format):
        write_table(df.limit(0), path, file_format)
        return df.count()

    star = run_nightly(
        spark, land(tmp_path, VALID_LINES), f"{tmp_path}/output", "monday"
    )
    monkeypatch.setattr("tillstar.jobs.publish.write_table", write_empty_table)
    with pytest.raises(ReconciliationError, match="but 0 were loaded"):
        publish_star(star, f"{tmp_path}/warehouse", "unpublished")
    assert not spark.catalog.databaseExists("unpublished")


def test_value_rules_accept_custom_limits_and_write_violations(spark, tmp_path):
    orders_df = raw_orders(
        spark, {"quantity": "9"}, {"order_id": "b", "quantity": "11", "channel": None}
    )
    report_df = run_rules(
        get_accepted_orders(orders_df, "landing_date"),
        build_value_rules(quantity_range=(1, 10)),
        str(tmp_path),
    )
    assert_same_rows(
        report_df.filter("broken_rows > 0"),
        [("quantity_range", 2, 1), ("unknown_channel", 2, 1)],
    )
    violations_df = spark.read.parquet(str(tmp_path)).select("order_id", "reasons")
    assert_same_rows(violations_df, [("b", "quantity_range,unknown_channel")])


def test_key_checks_partition_output_by_outcome(spark, tmp_path, either_join):
    lines_df = table(spark, [(1, 1)] * 5 + [(2, 9), (3, None)], "line int, part bigint")
    counts = run_key_checks(
        lines_df,
        ["line"],
        {"orphans": ForeignKey("part", spark.range(5))},
        str(tmp_path),
    )
    assert counts == {
        "total": 7,
        "null_key_rows": 1,
        "duplicate_keys": 1,
        "orphans": 1,
        "passed": 5,
        "failed": 2,
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/outcome=passed"), [(1, 1, None)] * 5
    )
    failed_df = spark.read.parquet(f"{tmp_path}/outcome=failed")
    assert_same_rows(failed_df, [(2, 9, "orphans"), (3, None, "null_key_rows")])
