"""Tests for streaming jobs: results are unaffected by micro-batch boundaries or crashes, and state stays bounded."""

from datetime import datetime, time

from tests.odd_tables import HEADER
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    raw_orders,
    table,
    write_files,
)
from tillstar.schemas import FEED_SCHEMAS
from tillstar.sources.landing import stream_landing
from tillstar.star.dimensions import CUSTOMER_DIMENSION, PRODUCT_DIMENSION
from tillstar.star.orders import get_accepted_orders
from tillstar.streaming.corrections import CorrectionMatchStream
from tillstar.streaming.gate import DedupeStream, QualityGateStream
from tillstar.streaming.star import DimensionStream, FactStream
from tillstar.streaming.totals import CustomerTierStream, DailySalesStream


def append_to_feed(spark, base_dir, feed_name, df=None):
    """Append `df` to the feed, if given, and return a streaming DataFrame that reads the feed."""
    if df is not None:
        df.coalesce(1).write.mode("append").parquet(f"{base_dir}/{feed_name}")
    return spark.readStream.schema(FEED_SCHEMAS[feed_name]).parquet(
        f"{base_dir}/{feed_name}"
    )


def process_order_changes(spark, base_dir, job, *overrides):
    """Append one raw order per dict of column overrides, run the job to completion and return its query."""
    query = job.start(
        append_to_feed(
            spark,
            base_dir,
            "raw_orders",
            raw_orders(spark, *overrides) if overrides else None,
        )
    )
    query.awaitTermination()
    return query


def test_quality_gate_stream_processes_files_exactly_once_and_records_batch_counts(
    spark, tmp_path, cut_off
):
    job = QualityGateStream(spark, f"{tmp_path}/output")

    def run_job():
        job.start(
            stream_landing(spark, f"{tmp_path}/date=*/channel=*/orders.csv")
        ).awaitTermination()

    write_files(
        tmp_path, {"date=2/channel=web/orders.csv": f"{HEADER}\na,1,7,,,1\nb,1,007,,,1"}
    )
    run_job()
    write_files(tmp_path, {"date=1/channel=web/orders.csv": f"{HEADER}\nc,1,7,,,1"})
    with cut_off():
        run_job()
    assert_same_rows(job.staging().select("order_id"), "a")
    run_job()
    assert_same_rows(job.staging().select("order_id"), "ac")
    assert_same_rows(
        job.quarantine().select("order_id", "source_file"),
        [("b", "date=2/channel=web/orders.csv")],
    )
    assert_same_rows(
        job.counts().select("batch_no", "passed", "failed"), [(1, 1, 1), (2, 1, 0)]
    )


def test_dedupe_refreshes_state_ttl_on_duplicates_and_evicts_expired_orders(
    spark, tmp_path, cut_off
):
    job = DedupeStream(spark, f"{tmp_path}/output")

    def ingest_orders(*day_numbers, order_id="a"):
        return process_order_changes(
            spark,
            tmp_path,
            job,
            *[{"order_id": order_id, "landing_date": day(n)} for n in day_numbers],
        )

    ingest_orders(1, 1)
    with cut_off():
        ingest_orders(1, 8, 15, 23)
    ingest_orders(23, 30, 38)
    ingest_orders(200, 200, order_id="b")
    expected = [("a", day(1)), ("a", day(23)), ("a", day(38)), ("b", day(200))]
    assert_same_rows(job.read().select("order_id", "landing_date"), expected)
    assert [
        (len(entry.digest), entry.landing_date) for entry in job.memory().collect()
    ] == [(32, day(200))]


def test_dedupe_keeps_existing_state_files_and_routes_late_orders_to_late_rows(
    spark, tmp_path, caplog
):
    job = DedupeStream(spark, f"{tmp_path}/output")
    process_order_changes(spark, tmp_path, job, {"landing_date": day(41)})
    state_files_before = list_data_files(tmp_path / "output/memory")
    process_order_changes(
        spark,
        tmp_path,
        job,
        {"order_id": "late", "landing_date": day(20)},
        {"landing_date": day(42)},
    )
    assert state_files_before < list_data_files(tmp_path / "output/memory")
    assert_same_rows(job.read().select("order_id", "landing_date"), [("a", day(41))])
    assert_same_rows(job.late_rows().select("order_id", "batch_no"), [("late", 2)])
    assert "1 rows landed out of order" in caplog.text


def test_daily_sales_counts_late_order_once_on_its_order_date(spark, tmp_path, cut_off):
    job = DailySalesStream(spark, f"{tmp_path}/output")
    process_order_changes(spark, tmp_path, job, {}, {"order_date": None})
    with cut_off():
        process_order_changes(
            spark, tmp_path, job, {"quantity": "3", "landing_date": day(300)}
        )
    process_order_changes(spark, tmp_path, job)
    assert_same_rows(
        job.read(),
        [(day(1), 1, "online", 2, 4, 40.0, 1), (None, 1, "online", 1, 1, 10.0, 0)],
    )


def test_tier_stream_emits_only_changed_customers(spark, tmp_path, cut_off):
    job = CustomerTierStream(spark, f"{tmp_path}/output")
    process_order_changes(
        spark, tmp_path, job, {"unit_price": "60"}, {"customer_id": "2"}
    )
    with cut_off():
        process_order_changes(spark, tmp_path, job, {"unit_price": "40"})
    (state_operator,) = process_order_changes(
        spark, tmp_path, job
    ).lastProgress.stateOperators
    assert "rocksdbSstFileSize" in state_operator.customMetrics
    assert_same_rows(
        job.changes().select("batch_no", "customer_id"), [(1, 1), (1, 2), (2, 1)]
    )
    assert_same_rows(
        job.read().select("customer_id", "spend", "tier"),
        [(1, 100.0, "Silver"), (2, 10.0, "Bronze")],
    )


def test_replay_of_committed_but_not_checkpointed_batch_is_idempotent(
    spark, tmp_path, cut_off, condense_often
):
    job = CustomerTierStream(spark, f"{tmp_path}/output")
    with cut_off(after_recording=True):
        process_order_changes(spark, tmp_path, job, {})
    process_order_changes(spark, tmp_path, job, {})
    assert_same_rows(job.changes().select("batch_no", "spend"), [(1, 10.0), (2, 20.0)])
    process_order_changes(spark, tmp_path, job, {"customer_id": "2"})
    assert_same_rows(job.read().select("customer_id", "spend"), [(1, 20.0), (2, 10.0)])


def test_dimension_stream_splits_historical_version_on_late_order(spark, tmp_path):
    job = DimensionStream(spark, f"{tmp_path}/output", PRODUCT_DIMENSION)
    process_order_changes(spark, tmp_path, job, {}, {"order_date": "2024-01-09"})
    assert job.read().count() == 1
    process_order_changes(
        spark, tmp_path, job, {"order_date": "2024-01-05", "unit_price": "8"}
    )
    versions_df = job.read().select("product_sk", "unit_price", "valid_to")
    assert_same_rows(
        versions_df, [(1, 10.0, day(4)), (2, 8.0, day(8)), (3, 10.0, None)]
    )


def test_fact_stream_keeps_and_flags_rows_without_dimension_version(
    spark, tmp_path, cut_off
):
    seed_orders_df = get_accepted_orders(raw_orders(spark, {}))
    job = FactStream(
        spark,
        f"{tmp_path}/output",
        PRODUCT_DIMENSION.build(seed_orders_df),
        CUSTOMER_DIMENSION.build(seed_orders_df),
    )
    with cut_off():
        process_order_changes(spark, tmp_path, job, {"order_date": "2024-03-01"})
    process_order_changes(spark, tmp_path, job, {"customer_id": "2"})
    assert_same_rows(
        job.read().select("product_sk", "customer_sk", "unresolved"),
        [(1, 1, False), (1, None, True)],
    )


def test_corrections_stay_pending_only_until_match_window_closes(
    spark, tmp_path, cut_off, caplog
):
    job = CorrectionMatchStream(spark, f"{tmp_path}/output")

    def run_job(orders, corrections):
        orders_df = raw_orders(
            spark,
            *[{"order_id": order_id, "landing_date": day(n)} for order_id, n in orders],
        )
        correction_rows = [
            (correction_id, "delete", datetime.combine(day(n), time(23)), order_id)
            for correction_id, order_id, n in corrections
        ]
        corrections_stream = append_to_feed(
            spark,
            tmp_path,
            "order_corrections",
            table(spark, correction_rows, FEED_SCHEMAS["order_corrections"]),
        )
        job.start(
            append_to_feed(spark, tmp_path, "raw_orders", orders_df), corrections_stream
        ).awaitTermination()

    run_job(
        [("too early", 5), ("early", 6), ("early", 6)],
        [(1, "too early", 20), (2, "early", 20), (3, "late", 20)],
    )
    assert_same_rows(
        job.read().select("correction_id", "landing_date"), [(2, day(6))] * 2
    )
    state_files_before = list_data_files(tmp_path / "output/orders")
    with cut_off():
        run_job(
            [("late", 23), ("too late", 24)],
            [(2, "early", 20), (3, "late", 20), (4, "too late", 20)],
        )
    run_job([("recent", 60)], [(4, "too late", 20), (5, "late", 37), (6, "never", 60)])
    expected = [
        (1, None),
        (2, day(6)),
        (2, day(6)),
        (3, day(23)),
        (4, None),
        (5, day(23)),
    ]
    assert_same_rows(job.read().select("correction_id", "landing_date"), expected)
    assert state_files_before < list_data_files(tmp_path / "output/orders")

    run_job([], [])
    assert "out of date order" not in caplog.text
    run_job([("straggler", 59)], [])
    assert "out of date order" in caplog.text
    assert_same_rows(job.waiting().select("order_id"), [("never",)])
    assert_same_rows(
        job.remembered_orders().select("order_id"), [("recent",), ("straggler",)]
    )

    job.finish()
    job.finish()
    assert_same_rows(
        job.read().select("correction_id", "landing_date"), [*expected, (6, None)]
    )
