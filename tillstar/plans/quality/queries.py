"""The quality gate, plus diagnostics for the issues it catches and those it misses."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.checks import ForeignKey, run_key_checks, run_rules
from tillstar.jobs.quality_gate import (
    read_quarantine,
    read_staging,
    run_quality_gate,
    write_unless_empty,
)
from tillstar.jobs.quarantine_repair import run_quarantine_repair
from tillstar.operators.drift import compute_weekly_drift
from tillstar.operators.profile import profile_columns, profile_nulls
from tillstar.operators.rules import flag_violations
from tillstar.operators.sampling import stratified_sample
from tillstar.operators.sketches import find_frequent_values
from tillstar.plans import inputs
from tillstar.quality import keys, spend, values
from tillstar.quality.gate import DEFAULT_GATE, with_source_file
from tillstar.schemas import ID_COLUMNS, ORDER_COLUMNS
from tillstar.sources.scratch import scratch_folder
from tillstar.sources.tables import create_literal_df, read_feed, write_table

SAMPLE_ROWS = 5
SAMPLE_SEED = 1
HOT_KEY_FRACTION = 0.01
DRIFT_COLUMNS = ("product_id", "category", "store_id", "channel", "quantity")


def quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on the depot files, writing staging and quarantine, and return its nine counts."""
    file_glob = inputs.extract_depot_files(spark, data_dir)
    output_dir = scratch_folder(spark, "gate")
    counts = run_quality_gate(
        spark,
        file_glob,
        f"{output_dir}/staging",
        f"{output_dir}/quarantine",
        allow_empty=True,
    )
    return create_literal_df(spark, [counts])


def staging_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw orders that pass the quality gate to staging and read them back."""
    path = scratch_folder(spark, "staging")
    valid_df = DEFAULT_GATE.staging_rows(inputs.raw_orders(spark, data_dir))
    return read_staging(spark, path) if write_unless_empty(valid_df, path) else valid_df


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw orders that fail the quality gate to quarantine and read them back with their source files."""
    path = scratch_folder(spark, "quarantine")
    invalid_df = DEFAULT_GATE.quarantine_rows(
        with_source_file(inputs.raw_orders(spark, data_dir))
    )
    return (
        read_quarantine(spark, path)
        if write_unless_empty(invalid_df, path)
        else invalid_df
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw orders, release those with a misspelled product id, and return each failed row's outcome."""
    root = scratch_folder(spark, "repair")
    raw_df = with_source_file(inputs.raw_orders(spark, data_dir))
    write_table(DEFAULT_GATE.staging_rows(raw_df), f"{root}/staging")
    write_table(DEFAULT_GATE.quarantine_rows(raw_df), f"{root}/quarantine")
    decisions_df = run_quarantine_repair(
        spark, f"{root}/staging", f"{root}/quarantine", f"{root}/repairs"
    )
    return decisions_df.select(
        *ID_COLUMNS, "source_file", "repaired_product_id", "released"
    )


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality gate's nine counts over all raw orders without writing any output."""
    return DEFAULT_GATE.summary(inputs.raw_orders(spark, data_dir))


def dq_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality gate counts and re-sent orders per landing folder, to help locate a bad delivery."""
    return DEFAULT_GATE.scorecard(inputs.raw_orders(spark, data_dir))


def dq_flag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order's ids with its `dq_failed` flag and the names of the rules it violates."""
    return flag_violations(
        inputs.raw_orders(spark, data_dir).select(*ID_COLUMNS, "landing_date"),
        DEFAULT_GATE.rules,
    )


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each raw order column, in a single scan without a wide shuffle."""
    return profile_nulls(inputs.raw_orders(spark, data_dir), ORDER_COLUMNS)


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, padded, distinct, longest and most frequent values of each raw order column."""
    return profile_columns(inputs.raw_orders(spark, data_dir), ORDER_COLUMNS)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids, distinguishing exact duplicates from conflicting rows."""
    return keys.find_duplicate_order_ids(inputs.raw_orders(spark, data_dir))


def dq_invalid_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product id values rejected by the quality gate, with the row count for each."""
    return keys.find_rejected_product_ids(inputs.raw_orders(spark, data_dir))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in raw orders with no match in the product catalog, store directory or customer feed."""
    parents = [
        read_feed(spark, data_dir, name)
        for name in ("product_catalog", "store_directory", "customer_updates")
    ]
    return keys.find_orphan_ids(inputs.raw_orders(spark, data_dir), *parents)


def dq_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and write the accepted orders that violate type, range or domain rules the gate does not enforce."""
    orders_df = inputs.orders(spark, data_dir, "landing_date")
    return run_rules(
        orders_df, values.build_value_rules(), scratch_folder(spark, "offenders")
    )


def dq_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the composite key and three foreign keys of order lines, split by validity, and return the counts."""
    foreign_keys = {
        "orphan_orders": ForeignKey(
            "l_orderkey", read_feed(spark, data_dir, "orders").select("o_orderkey")
        ),
        "orphan_parts": ForeignKey(
            "l_partkey", read_feed(spark, data_dir, "part").select("p_partkey")
        ),
        "orphan_suppliers": ForeignKey(
            "l_suppkey", read_feed(spark, data_dir, "supplier").select("s_suppkey")
        ),
    }
    lines_df = read_feed(spark, data_dir, "lineitem")
    counts = run_key_checks(
        lines_df,
        ["l_orderkey", "l_linenumber"],
        foreign_keys,
        scratch_folder(spark, "lines"),
    )
    return create_literal_df(spark, [counts])


def inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic stratified sample of passed and failed rows per landing date for manual review."""
    flagged_df = flag_violations(inputs.raw_orders(spark, data_dir), DEFAULT_GATE.rules)
    group_cols = ["landing_date", "dq_failed"]
    return stratified_sample(
        flagged_df.select(*group_cols, *ORDER_COLUMNS),
        group_cols,
        SAMPLE_ROWS,
        SAMPLE_SEED,
    )


def product_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's name and category conflicts across its orders and against the catalog."""
    return values.find_label_conflicts(
        inputs.orders(spark, data_dir), read_feed(spark, data_dir, "product_catalog")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced far from their product's monthly median, which would cause false price versions or tiers."""
    return values.find_price_outliers(inputs.orders(spark, data_dir))


def dq_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in product, category, store, channel and quantity for each landing week."""
    return compute_weekly_drift(
        inputs.raw_orders(spark, data_dir), "landing_date", DRIFT_COLUMNS
    )


def resent_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose spend is inflated by re-sent orders, with their tier after deduplication."""
    return spend.find_spend_inflated_by_duplicates(
        inputs.orders(spark, data_dir, "landing_date")
    )


def unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns without a matching purchase, which incorrectly lower the customer's spend and tier."""
    return spend.find_excess_returns(inputs.orders(spark, data_dir))


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write id sketches per landing date and use them to estimate daily, monthly and overall distinct counts."""
    path = scratch_folder(spark, "id-summaries")
    keys.build_daily_id_sketches(inputs.raw_orders(spark, data_dir)).write.mode(
        "overwrite"
    ).parquet(path)
    return keys.estimate_distinct_ids(spark.read.parquet(path))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that appear in about 1% or more of the raw orders, such as placeholders and shared accounts."""
    return find_frequent_values(
        inputs.raw_orders(spark, data_dir), ID_COLUMNS, HOT_KEY_FRACTION
    )
