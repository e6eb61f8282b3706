"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import json
from datetime import datetime

import pytest

from tests.odd_tables import HEADER
from tests.support import (
    assert_same_rows,
    day,
    raw_orders,
    fetch_sql_rows,
    table,
    write_files,
)
from tillstar.cli import main
from tillstar.jobs.dimension_merge import StoredDimension
from tillstar.jobs.fact_restatement import StoredFact
from tillstar.jobs.upserts import StoredOrders, StoredProfiles, StoredStores
from tillstar.jobs.warehouse import Warehouse
from tillstar.schemas import FEED_SCHEMAS
from tillstar.star.dimensions import CUSTOMER_DIMENSION


@pytest.fixture
def run(spark, capsys, tmp_path, odd_dir):
    """Return a function that runs a CLI command and returns its stdout.

    `+name` expands to an input table path and `/name` to a path under `tmp_path`.
    """

    def expand_arg(arg: str) -> str:
        if arg.startswith("+"):
            return f"{odd_dir}/{arg[1:]}.parquet"
        return f"{tmp_path}{arg}" if arg.startswith("/") else arg

    def run_command(command: str) -> str:
        main([expand_arg(arg) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def counts(output: str) -> dict:
    return json.loads(output.splitlines()[-1])


def test_pipeline_from_raw_orders_to_warehouse(spark, run, odd_dir, empty_dir):
    run("land +raw_orders /landing")
    assert "|ok " in run("audit /landing /audit --files date=*/channel=*/*.csv")
    gate_counts = counts(
        run("gate /landing/date=*/channel=*/*.csv /staging /quarantine")
    )
    assert [tuple(gate_counts.values())] == fetch_sql_rows(odd_dir, "dq_summary")

    repair_counts = counts(run("repair /staging /quarantine /journal"))
    star_counts = counts(run("star /staging /star --null-prices skip"))
    assert repair_counts["checked"] == gate_counts["failed"]
    assert (
        star_counts["fact_sales"] == gate_counts["passed"] + repair_counts["released"]
    )
    assert counts(run("publish /star /warehouse")) == star_counts
    main(["query", empty_dir, "warehouse_publish"])
    assert spark.table("fact_sales").count() == star_counts["fact_sales"]

    assert f"|{star_counts['fact_sales']} " in run(
        "load-fact /staging /facts --batch-id first"
    )
    merge_output = run(
        "merge-dimension /staging /tiers --dimension customer --batch-id first"
    )
    assert f"|{star_counts['dim_customer']} " in merge_output


def test_nightly_gate_new_and_incremental_loads_match_full_rebuild(
    spark, run, tmp_path
):
    for night in (1, 2):
        order = f"{night},1,7,,,1,,1,60,2024-01-0{night}"
        write_files(
            tmp_path,
            {
                f"landing/date=2024-01-0{night}/channel=web/orders.csv": f"{HEADER}\n{order}"
            },
        )
        assert [counts(run("gate-new /landing /gated")) for _ in range(2)] == [
            {"load_no": night},
            {"load_no": None},
        ]
        run(f"load-fact /gated/staging /facts --batch-id night-{night}")
        run(
            f"merge-dimension /gated/staging /tiers --dimension customer --batch-id night-{night}"
        )
    run("load-fact /gated/staging /facts --batch-id night-1")
    run(
        "merge-dimension /gated/staging /tiers --dimension customer --batch-id nothing-new"
    )
    facts = StoredFact(spark, f"{tmp_path}/facts")
    tiers = StoredDimension(spark, f"{tmp_path}/tiers", CUSTOMER_DIMENSION)
    assert_same_rows(
        facts.read().select("order_id", "customer_sk"), [("1", 1), ("2", 2)]
    )
    assert_same_rows(
        tiers.read().select("tier", "valid_from"),
        [("Bronze", day(1)), ("Silver", day(2))],
    )


def test_upsert_outputs_match_reference_sql(spark, run, tmp_path, odd_dir):
    run("land +raw_orders /landing")
    run("night /landing/date=*/channel=*/*.csv /night --run-id first --format parquet")
    for command, job_cls, query_name in [
        ("upsert-orders +raw_orders +order_corrections", StoredOrders, "orders_upsert"),
        (
            "upsert-profiles +customer_updates",
            StoredProfiles,
            "customer_profile_upsert",
        ),
        (
            "upsert-stores --format parquet /night/star +store_directory",
            StoredStores,
            "dim_store_upsert",
        ),
    ]:
        run(f"{command} /{query_name} --batch-id first")
        assert_same_rows(
            job_cls(spark, f"{tmp_path}/{query_name}").read(),
            fetch_sql_rows(odd_dir, query_name),
        )


def test_streaming_outputs_match_reference_sql(spark, run, tmp_path, odd_dir):
    def read_output(table_path: str):
        return spark.read.parquet(f"{tmp_path}/{table_path}").drop("batch_no")

    run("land +raw_orders /landing")
    run("stream-gate /landing/date=*/channel=*/*.csv /gate --files-per-batch 100")
    assert_same_rows(
        read_output("gate/staging"), fetch_sql_rows(odd_dir, "staging_orders")
    )
    run("stream-orders +raw_orders /tiers --table dim-customer")
    assert_same_rows(
        read_output("tiers/versions"), fetch_sql_rows(odd_dir, "dim_customer")
    )
    run("stream-corrections +raw_orders +order_corrections /corrections --finish")
    assert_same_rows(
        read_output("corrections/matches"),
        fetch_sql_rows(odd_dir, "stream_correction_match"),
    )

    run("star /gate/staging /star --format parquet")
    run("stream-facts +raw_orders /star /sales --format parquet")
    expected = fetch_sql_rows(
        odd_dir, "fact_sales", "SELECT order_id, product_sk, customer_sk FROM result"
    )
    assert_same_rows(
        read_output("sales/facts").select("order_id", "product_sk", "customer_sk"),
        expected,
    )


def test_recall_removes_rows_loaded_from_matching_files(spark, run, tmp_path):
    write_files(
        tmp_path,
        {
            f"landing/date={name}/channel=web/orders.csv": f"{HEADER}\n{name},1,7,,,1"
            for name in "ab"
        },
    )
    assert "|fact_sales|2|2|0|" in run(
        "load /landing/date=*/channel=*/orders.csv /warehouse"
    ).replace(" ", "")
    assert "|staging|1|0|1|" in run("recall /warehouse --files date=a").replace(" ", "")
    assert_same_rows(
        Warehouse(spark, f"{tmp_path}/warehouse").read("fact_sales").select("order_id"),
        "b",
    )


def test_erase_removes_deleted_customer_but_keeps_reactivated_customer(
    spark, run, tmp_path
):
    changes = [(1, "1", "delete"), (2, "2", "delete"), (3, "2", "upsert")]
    updates_df = table(
        spark,
        [(*change, datetime(2024, 1, 1)) for change in changes],
        FEED_SCHEMAS["customer_updates"],
    )
    updates_df.write.parquet(f"{tmp_path}/updates")
    table_dirs = [
        "staging",
        "quarantine",
        "star/fact_sales",
        "star/dim_customer",
        "profiles",
    ]
    for table_dir in table_dirs:
        raw_orders(spark, {"customer_id": "01"}, {"customer_id": "2"}).write.parquet(
            f"{tmp_path}/{table_dir}"
        )
    run("erase /updates /staging /quarantine /star /profiles /journal --format parquet")
    remaining_ids = [
        {
            row.customer_id
            for row in spark.read.parquet(f"{tmp_path}/{table_dir}").collect()
        }
        for table_dir in table_dirs
    ]
    assert remaining_ids == [{None, "2"}] * 3 + [{"2"}] * 2


def test_query_writes_result_to_output(spark, capsys, tmp_path, odd_dir):
    main(["query", odd_dir, "dim_store", "--output", str(tmp_path)])
    assert counts(capsys.readouterr().out) == {
        "rows": len(fetch_sql_rows(odd_dir, "dim_store"))
    }


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "fact_sales: The sales fact" in capsys.readouterr().out
