"""Tests that incremental loads match a full rebuild regardless of batching, interruptions or replays."""

import pytest
from pyarrow.parquet import ParquetFile
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    order,
    raw_orders,
    fetch_sql_rows,
)
from tillstar.customers.profiles import is_valid_update
from tillstar.jobs import fact_restatement
from tillstar.jobs.dimension_merge import StoredDimension
from tillstar.jobs.fact_restatement import STEPS, StoredFact
from tillstar.jobs.incremental_gate import IncrementalQualityGate
from tillstar.jobs.quality_gate import read_quarantine, read_staging
from tillstar.jobs.upserts import StoredOrders, StoredProfiles, StoredStores
from tillstar.sources.landing import write_landing
from tillstar.sources.tables import read_feed
from tillstar.star.dimensions import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    build_store_dimension,
)
from tillstar.star.facts import FACT_COLUMNS, build_sales_fact
from tillstar.star.orders import get_accepted_orders, deduplicate_orders


def split_into_three_batches(df):
    """Split rows into three batches by hash, so that batch order is unrelated to event time."""
    return {
        f"batch-{bucket}": df.filter(
            F.pmod(F.xxhash64(*df.columns), F.lit(3)) == bucket
        )
        for bucket in range(3)
    }


def test_incremental_gate_processes_each_folder_once(spark, tmp_path, cut_off):
    def write_partition(day_num):
        overrides = {"order_id": str(day_num), "landing_date": day(day_num)}
        write_landing(
            raw_orders(spark, overrides, overrides, overrides | {"product_id": "0"}),
            f"{tmp_path}/landing",
        )

    gate = IncrementalQualityGate(spark, f"{tmp_path}/landing", f"{tmp_path}/output")
    write_partition(2)
    assert gate.run() == 1
    write_partition(3)
    assert gate.run(stop_after="staging") == 2
    write_partition(1)
    with cut_off():
        gate.run()
    assert [gate.run(), gate.run()] == [2, 3]

    files = list_data_files(tmp_path)
    assert gate.run() is None
    assert list_data_files(tmp_path) == files
    assert_same_rows(
        gate.report(),
        [
            (day(day_num), "online", load_no, 2, 1)
            for load_no, day_num in enumerate([2, 3, 1], 1)
        ],
    )
    assert_same_rows(
        read_staging(spark, gate.staging_path).select("order_id"), "112233"
    )
    assert_same_rows(
        read_quarantine(spark, gate.quarantine_path).select("order_id"), "123"
    )


@pytest.mark.usefixtures("condense_often")
@pytest.mark.parametrize(
    ("name", "dimension"),
    [("dim_product", PRODUCT_DIMENSION), ("dim_customer", CUSTOMER_DIMENSION)],
)
def test_merged_dimension_matches_full_rebuild(
    spark, tmp_path, odd_dir, odd_orders, cut_off, name, dimension
):
    dim_table = StoredDimension(spark, str(tmp_path), dimension)
    *earlier_batches, last_batch = split_into_three_batches(
        get_accepted_orders(odd_orders)
    ).items()
    for batch in earlier_batches:
        dim_table.merge(*batch)
    rows_before = dim_table.read().collect()
    with cut_off():
        dim_table.merge(*last_batch)
    assert_same_rows(dim_table.read(), rows_before)

    for batch in [last_batch, last_batch, *earlier_batches]:
        dim_table.merge(*batch)
    assert_same_rows(dim_table.read(), fetch_sql_rows(odd_dir, name))


def test_restated_fact_matches_full_rebuild_after_interruption_at_any_step(
    spark, tmp_path, odd_dir, odd_orders, cut_off
):
    fact_table = StoredFact(spark, str(tmp_path))
    first_batch, second_batch, third_batch = split_into_three_batches(
        get_accepted_orders(odd_orders)
    ).items()
    fact_table.load(*first_batch)
    for step in STEPS:
        with cut_off():
            fact_table.load(*second_batch)
        fact_table.load(*second_batch, stop_after=step)
    fact_table.load(*third_batch)
    fact_table.load(*second_batch)
    assert_same_rows(
        fact_table.read().select(*FACT_COLUMNS), fetch_sql_rows(odd_dir, "fact_sales")
    )


def test_restatement_rewrites_only_changed_partitions(spark, tmp_path):
    def create_orders_df(*overrides):
        return get_accepted_orders(raw_orders(spark, *overrides))

    unrelated_sale = {"product_id": "8", "customer_id": "2", "order_date": "2024-01-09"}
    fact_table = StoredFact(spark, str(tmp_path))
    fact_table.load(
        "first", create_orders_df({}, {"order_date": "2024-01-05"}, unrelated_sale)
    )
    files_before = list_data_files(fact_table.path)
    fact_table.load(
        "late", create_orders_df({"order_date": "2024-01-03", "unit_price": "9"})
    )

    unchanged_partitions = sorted(
        file.parent.name for file in files_before & list_data_files(fact_table.path)
    )
    assert unchanged_partitions == ["order_date=2024-01-01", "order_date=2024-01-09"]
    changes_df = fact_table.last_changes().select(
        "change", "order_date", "old_product_sk", "product_sk"
    )
    assert_same_rows(
        changes_df, [("insert", day(3), None, 2), ("restate", day(5), 1, 3)]
    )


def test_restatement_scans_affected_partitions_once_and_report_reads_only_changed_rows(
    spark, tmp_path, rows_read
):
    fact_table = StoredFact(spark, str(tmp_path))
    fact_table.load(
        "first",
        get_accepted_orders(
            raw_orders(spark, order(1), order(2), *[order(2, 1, 2, 8)] * 20)
        ),
    )
    fact_reads, prepared_reads = (
        rows_read(fact_restatement, tmp_path / name)
        for name in ("fact_sales", "prepared")
    )
    fact_table.load(
        "late", get_accepted_orders(raw_orders(spark, order(2, price=9, quantity=10)))
    )
    assert fact_reads.value == 21

    prepared_reads.value = 0
    changes_df = fact_table.last_changes().select(
        "change", "old_product_sk", "product_sk", "old_customer_sk", "customer_sk"
    )
    assert_same_rows(
        changes_df, [("insert", None, 2, None, 2), ("restate", 1, 2, 1, 2)]
    )
    assert prepared_reads.value == 2


@pytest.mark.parametrize(
    ("either_join", "short_history"),
    [("broadcast", 200), ("salted", 200), ("broadcast", 0)],
    indirect=["either_join"],
)
def test_restatement_handles_null_surrogate_keys_null_ids_and_duplicates(
    spark, tmp_path, monkeypatch, configure, either_join, short_history
):
    monkeypatch.setattr("tillstar.operators.point_in_time.SHORT_HISTORY", short_history)
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    fact_table = StoredFact(spark, str(tmp_path))
    loaded_orders = []

    def load_and_get_restated(batch_id, *orders):
        loaded_orders.extend(orders)
        fact_table.load(batch_id, get_accepted_orders(raw_orders(spark, *orders)))
        restated_df = fact_table.last_changes().filter("change = 'restate'")
        return restated_df.select(
            "customer_id", "order_date", "old_customer_sk", "customer_sk"
        )

    load_and_get_restated(
        "first",
        order(2),
        order(5),
        order(5),
        order(5, customer="x"),
        order(None, customer="x"),
    )
    unmatched_rows = [(1, day(day_num), 1, None) for day_num in (2, 5, 5)]
    assert_same_rows(
        load_and_get_restated(
            "undated", order(None), order(1, customer="x", quantity=99)
        ),
        unmatched_rows,
    )
    assert_same_rows(
        load_and_get_restated("promotion", order(3, quantity=10)),
        [(1, day(5), None, 2)] * 2,
    )
    assert_same_rows(load_and_get_restated("empty"), [])
    assert_same_rows(
        fact_table.read().select(*FACT_COLUMNS),
        build_sales_fact(get_accepted_orders(raw_orders(spark, *loaded_orders))),
    )


def test_undated_order_from_new_customer_does_not_reprocess_dated_facts(
    spark, tmp_path
):
    fact_table = StoredFact(spark, str(tmp_path))
    undated_order = {"order_date": None}
    fact_table.load(
        "first",
        get_accepted_orders(
            raw_orders(spark, undated_order, {}, {"order_date": "2024-01-05"})
        ),
    )
    fact_table.load(
        "second",
        get_accepted_orders(raw_orders(spark, undated_order | {"customer_id": "2"})),
    )
    prepared_df = spark.read.parquet(f"{tmp_path}/prepared").select(
        "customer_id", "order_date", "change"
    )
    assert_same_rows(prepared_df, [(1, None, None), (2, None, "insert")])


def test_single_customer_batch_writes_only_that_customer(
    spark, tmp_path, odd_dir, odd_orders
):
    tiers = StoredDimension(spark, f"{tmp_path}/tiers", CUSTOMER_DIMENSION)
    profiles = StoredProfiles(spark, f"{tmp_path}/crm")
    updates_df = read_feed(spark, odd_dir, "customer_updates").filter(is_valid_update())
    tiers.merge("all", get_accepted_orders(odd_orders))
    profiles.merge("all", updates_df)
    files_before = list_data_files(tmp_path)
    tiers.merge("one", get_accepted_orders(raw_orders(spark, {"customer_id": "3"})))
    profiles.merge("one", updates_df.withColumn("customer_id", F.lit("3")))
    assert files_before < list_data_files(tmp_path)
    ids_per_file = [
        ParquetFile(file).read()["customer_id"].to_pylist()
        for file in list_data_files(tmp_path) - files_before
    ]
    assert {
        int(customer_id)
        for customer_ids in ids_per_file
        for customer_id in customer_ids
    } == {3}


def test_new_load_raises_while_previous_load_is_incomplete(spark, tmp_path):
    fact_table = StoredFact(spark, str(tmp_path))
    orders_df = get_accepted_orders(raw_orders(spark, {}))
    fact_table.load("first", orders_df, stop_after=STEPS[0])
    with pytest.raises(RuntimeError, match="cut off"):
        fact_table.load("second", orders_df)


@pytest.mark.parametrize(("rewrite_share", "is_rewritten"), [(0.1, True), (0.5, False)])
def test_order_upsert_keeps_latest_correction_across_batches(
    spark, tmp_path, odd_dir, odd_orders, rewrite_share, is_rewritten
):
    orders_table = StoredOrders(spark, str(tmp_path), rewrite_share=rewrite_share)
    orders_table.create(
        deduplicate_orders(get_accepted_orders(odd_orders, "landing_date"))
    )
    initial_files = list_data_files(tmp_path / "table")
    corrections_df = read_feed(spark, odd_dir, "order_corrections")
    for batch in [*split_into_three_batches(corrections_df).items()] * 2:
        orders_table.merge(*batch)
    is_unknown_type = "change_type = 'UPSERT'"
    assert_same_rows(
        orders_table.quarantine().filter(is_unknown_type).drop("batch_no"),
        corrections_df.filter(is_unknown_type),
    )
    assert_same_rows(orders_table.read(), fetch_sql_rows(odd_dir, "orders_upsert"))

    orders_table.merge("all of them again", corrections_df)
    assert_same_rows(
        StoredOrders(spark, str(tmp_path)).read(),
        fetch_sql_rows(odd_dir, "orders_upsert"),
    )
    assert (list_data_files(tmp_path / "table") != initial_files) == is_rewritten


def test_profile_upsert_keeps_latest_change_across_batches(
    spark, tmp_path, odd_dir, cut_off, condense_often
):
    profiles = StoredProfiles(spark, str(tmp_path))
    updates_df = read_feed(spark, odd_dir, "customer_updates")
    for batch in split_into_three_batches(updates_df).items():
        with cut_off():
            profiles.merge(*batch)
        profiles.merge(*batch)
        profiles.merge(*batch)
    assert_same_rows(
        profiles.read(), fetch_sql_rows(odd_dir, "customer_profile_upsert")
    )
    invalid_df = updates_df.filter(
        "customer_id IS NULL OR changed_at IS NULL OR change_type = 'UPSERT'"
    )
    assert_same_rows(profiles.quarantine().drop("batch_no"), invalid_df)


def test_store_directory_merge_is_idempotent(spark, tmp_path, odd_dir, odd_orders):
    stores_table = StoredStores(spark, str(tmp_path))
    for batch_id in ("monday", "tuesday"):
        stores_table.create(build_store_dimension(get_accepted_orders(odd_orders)))
        stores_table.merge(batch_id, read_feed(spark, odd_dir, "store_directory"))
    assert_same_rows(stores_table.read(), fetch_sql_rows(odd_dir, "dim_store_upsert"))
