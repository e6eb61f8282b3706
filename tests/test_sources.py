"""Tests for landing files, stored tables, batches and scratch storage. All malformed input here is synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.odd_tables import HEADER
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    raw_orders,
    table,
    write_files,
)
from tillstar.jobs.incremental_gate import IncrementalQualityGate
from tillstar.jobs.quality_gate import run_quality_gate
from tillstar.quality.deliveries import audit_files
from tillstar.session import default_settings
from tillstar.sources import filesystem
from tillstar.sources.archive import extract_archive
from tillstar.sources.batch_store import RETAINED_SNAPSHOTS, BatchStore
from tillstar.sources.landing import (
    read_landing,
    read_lines,
    scan_landing,
    stream_landing,
    write_landing,
)
from tillstar.sources.ledger import MarkerLedger
from tillstar.sources.scratch import materialize, scratch_folder, scratch_scope
from tillstar.sources.tables import Format, read_table, write_table
from tillstar.streaming.gate import QualityGateStream

CSV_EDGE_CASE_TEXTS = [
    " a ",
    " ",
    "NULL",
    "a,b",
    '"',
    '""',
    '"a" b',
    "\\",
    '\\"',
    "a\nb",
    "a\rb",
    "a\r\nb",
    "\n",
    "#a",
    "\t",
]
CSV_EDGE_CASE_TEXTS += ['a\x00"b', "\x00"]
LANDING_FILE = "date=2024-01-01/channel=online/orders.csv"


def test_landing_round_trip_preserves_text_exactly(spark, tmp_path):
    overrides = [
        dict.fromkeys(["order_id", "channel", "order_date"], text)
        for text in [*CSV_EDGE_CASE_TEXTS, None]
    ]
    overrides += [
        {"landing_channel": name}
        for name in ("", "007", "a b/c=d", "100%+", "ONLINE", "[\u00e9]*")
    ]
    orders_df = raw_orders(spark, *overrides)
    write_landing(orders_df, str(tmp_path))
    assert_same_rows(
        read_landing(spark, str(tmp_path), multi_line=True).select(orders_df.columns),
        orders_df,
    )


def test_landing_files_include_header_and_preserve_row_channel(spark, tmp_path):
    write_landing(
        raw_orders(spark, {"channel": "kiosk", "category": ""}), str(tmp_path)
    )
    (file,) = list_data_files(tmp_path / "date=2024-01-01/channel=online")
    assert file.read_text().splitlines() == [
        HEADER,
        "a,1,7,Lamp,,1,kiosk,1,10,2024-01-01",
    ]


def test_write_landing_overwrites_only_affected_partitions(spark, tmp_path):
    write_landing(
        raw_orders(
            spark, {"order_id": "old"}, {"order_id": "kept", "landing_date": day(2)}
        ),
        str(tmp_path),
    )
    write_landing(raw_orders(spark, {"order_id": "new"}), str(tmp_path))
    assert_same_rows(
        read_landing(spark, str(tmp_path)).select("order_id"), [("new",), ("kept",)]
    )


def test_scan_returns_one_row_per_line_even_if_malformed(spark, tmp_path):
    lines = [
        "\ufeffany header",
        "short,1",
        "",
        '"unclosed,1,2',
        'quoted,"",7,"a ""b"", c",,,kiosk,,,,surplus',
        HEADER,
    ]
    write_files(
        tmp_path,
        {
            LANDING_FILE: "\r\n".join(lines),
            f"{LANDING_FILE}.tmp": f"{HEADER}\nunfinished",
        },
    )
    rows = scan_landing(spark, f"{tmp_path}/date=*/channel=*/orders.csv").collect()
    assert len(rows) == 4
    assert ("short", "1", *[None] * 8, LANDING_FILE) in rows
    assert (
        "quoted",
        None,
        "7",
        'a "b", c',
        None,
        None,
        "kiosk",
        None,
        None,
        None,
        LANDING_FILE,
    ) in rows
    assert (*HEADER.split(","), LANDING_FILE) in rows


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (
            "date=*/channel=*/orders.csv",
            ["date=1/channel=a/orders.csv", "date=22/channel=a/orders.csv"],
        ),
        ("date=?/channel=*/orders.csv", ["date=1/channel=a/orders.csv"]),
        ("date={22,3}/channel=[a-c]/orders.csv", ["date=22/channel=a/orders.csv"]),
        ("date=*/*.csv", ["date=1/orders.csv"]),
        (
            "date=2*/channel=*",
            ["date=22/channel=a/orders.csv", "date=22/channel=a/old/orders.csv"],
        ),
        ("date=1/channel=a/orders.csv", ["orders.csv"]),
        ("date=*/channel=*/order.csv", []),
        ("day=*/channel=*/orders.csv", []),
    ],
)
def test_scan_reads_files_matching_glob_and_reports_relative_paths(
    spark, tmp_path, pattern, expected
):
    directories = [
        "date=1",
        "date=1/channel=a",
        "date=1/backup",
        "date=22/channel=a",
        "date=22/channel=a/old",
    ]
    root = tmp_path / "caf\u00e9 100%"
    write_files(
        root, {f"{directory}/orders.csv": f"{HEADER}\na" for directory in directories}
    )
    assert sorted(
        row.source_file for row in scan_landing(spark, f"{root}/{pattern}").collect()
    ) == sorted(expected)


def test_header_is_skipped_once_when_file_is_split_across_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    write_files(
        tmp_path,
        {
            f"north/{LANDING_FILE}": HEADER + "\nshort,1" * 500,
            "north/notes.txt": "hello",
        },
    )
    partition_counts = (
        scan_landing(spark, f"{tmp_path}/*/{LANDING_FILE}")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 1
        and sum(row_count for _, row_count in partition_counts) == 500
    )
    expected_audit = [
        (f"north/{LANDING_FILE}", "ok", 500, 500, 0),
        ("north/notes.txt", "ignored", 0, 0, 0),
    ]
    assert_same_rows(audit_files(read_lines(spark, str(tmp_path))), expected_audit)


def test_all_readers_agree_on_line_counts(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.files.maxPartitionBytes": "20000",
        }
    )
    valid_line = "a,1,7,,,1"
    landing_dir = tmp_path / "landing"
    pattern = "date=*/channel=*/orders.csv"
    lines = [
        "  ",
        HEADER,
        valid_line,
        "\t",
        "   ",
        '"stray,1,7',
        valid_line + ",x" * 30_000,
        valid_line,
        "\x1a",
    ]
    write_files(
        landing_dir,
        {
            LANDING_FILE: "\n".join(lines),
            "date=2024-01-02 00:00/channel=a:b/orders.csv": f"\t\r{valid_line}",
        },
    )
    passed, failed = 4, 3

    scanned_df = scan_landing(spark, f"{landing_dir}/{pattern}").select("order_id")
    assert_same_rows(scanned_df, [("a",)] * passed + [("\t",), ('"stray',), ("\x1a",)])
    assert (
        audit_files(read_lines(spark, str(landing_dir)), pattern)
        .agg(F.sum("data_lines"))
        .first()[0]
        == passed + failed
    )
    counts = run_quality_gate(
        spark,
        f"{landing_dir}/{pattern}",
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        preview=False,
    )
    assert (counts["passed"], counts["failed"]) == (passed, failed)

    gate = IncrementalQualityGate(spark, str(landing_dir), f"{tmp_path}/gated")
    stream = QualityGateStream(spark, f"{tmp_path}/streamed")
    gate.run()
    assert gate.report().agg(
        F.sum("staged_rows"), F.sum("quarantined_rows")
    ).first() == (passed, failed)
    stream.start(stream_landing(spark, f"{landing_dir}/{pattern}")).awaitTermination()
    assert (stream.staging().count(), stream.quarantine().count()) == (passed, failed)


def test_extract_archive_rejects_path_traversal(spark, tmp_path):
    archive_df = table(
        spark, [(f"../{LANDING_FILE}", HEADER)], "file_path string, file_text string"
    )
    with pytest.raises(PySparkException, match="outside its depot folder"):
        extract_archive(archive_df, str(tmp_path / "root"))
    assert not list(tmp_path.rglob("*.csv"))


@pytest.mark.parametrize("file_format", Format)
def test_table_round_trip_preserves_values_and_types(spark, tmp_path, file_format):
    rows = [(text, 0.1 + 0.2, day(-200_000)) for text in CSV_EDGE_CASE_TEXTS] + [
        (None, None, None),
        ("x", 1e-300, day(1)),
    ]
    df = table(spark, rows, "text string, amount double, day date")
    assert write_table(df, str(tmp_path), file_format) == len(rows)
    assert_same_rows(read_table(spark, str(tmp_path), df.schema, file_format), rows)


def test_interrupted_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))

    def write_batch(batch, value):
        batch.replace("current", spark.range(value, value + 1, numPartitions=1))
        batch.append("log", spark.range(value, value + 1, numPartitions=1))

    for batch_no in range(RETAINED_SNAPSHOTS):
        with store.new_batch(f"batch/{batch_no}") as batch:
            write_batch(batch, batch_no)
    with pytest.raises(InterruptedError), store.new_batch("last") as batch:
        write_batch(batch, 98)
        raise InterruptedError
    assert "last" not in store
    assert_same_rows(store.latest.read("current"), [(RETAINED_SNAPSHOTS - 1,)])
    assert store.latest.read_appended("log").count() == RETAINED_SNAPSHOTS

    with store.new_batch("last") as batch:
        write_batch(batch, 99)
    assert_same_rows(store.latest.read("current"), [(99,)])
    assert sorted(row.id for row in store.latest.read_appended("log").collect()) == [
        *range(RETAINED_SNAPSHOTS),
        99,
    ]


def test_compacted_table_includes_each_batch_once_and_reads_only_recent_batches(
    spark, tmp_path, condense_often
):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    for batch_no in range(1, 6):
        store = BatchStore(spark, str(tmp_path))
        with store.new_batch(str(batch_no)) as batch:
            batch.append(
                "numbers", spark.range(10**batch_no, 10**batch_no + 1, numPartitions=1)
            )
            batch.condense("numbers", sum_ids)
    assert_same_rows(
        store.latest.read_condensed("numbers"), [(11_110, None), (100_000, 5)]
    )


def test_ledger_skips_completed_steps(spark, tmp_path):
    executed = []
    steps = {
        "first": lambda: executed.append("first"),
        "second": lambda: executed.append("second"),
    }
    for run_id, stop_after in [
        ("monday", "first"),
        ("monday", None),
        ("monday", None),
        ("tuesday", "first"),
    ]:
        MarkerLedger(spark, str(tmp_path)).run_steps(run_id, steps, stop_after)
    assert executed == ["first", "second", "first"]
    with pytest.raises(ValueError, match="unknown step"):
        MarkerLedger(spark, str(tmp_path)).run_steps("monday", steps, "third")


def test_ledger_lists_marker_files_only_once(spark, tmp_path, monkeypatch):
    count_matches_spy = Mock(wraps=filesystem.count_matches)
    monkeypatch.setattr(filesystem, "count_matches", count_matches_spy)
    ledger = MarkerLedger(spark, str(tmp_path))
    for count in range(1, 20):
        ledger.record(str(count))
        assert len(ledger) == count
    assert count_matches_spy.call_count == 1


def test_ledger_counts_commits_from_other_writers_but_not_uncommitted_markers(
    spark, tmp_path
):
    ledger_dir = tmp_path / "runs [2024]"
    ledger_a = MarkerLedger(spark, str(ledger_dir))
    ledger_b = MarkerLedger(spark, str(ledger_dir))
    for count, writer in enumerate([ledger_a, ledger_b, ledger_b, ledger_a], start=1):
        writer.record(str(count))
        assert len(ledger_a) == len(ledger_b) == count
    (ledger_dir / "next-5").touch()
    assert len(ledger_a) == len(ledger_b) == 4
    ledger_b.record("after the crash")
    assert len(ledger_a) == len(ledger_b) == 5


def test_default_settings_preserve_user_config_and_are_reverted_on_exit(
    spark, configure
):
    user_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configure({user_key: "1000"})
    original_value = spark.conf.get(unset_key)
    with default_settings(spark, {user_key: "7", unset_key: "7"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("1000", "7")
    assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == (
        "1000",
        original_value,
    )


def test_scratch_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_dir = Path(scratch_folder(spark, "outer"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert all(
            str(checkpoint_dir) in file
            for file in materialize(spark.range(3)).inputFiles()
        )
    assert outer_dir in paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "table")
