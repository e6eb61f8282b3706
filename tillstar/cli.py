"""The command line: one command per job, each taking its paths as arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs import nightly
from tillstar.jobs.dimension_merge import StoredDimension
from tillstar.jobs.erasure import (
    build_customer_tables,
    get_deleted_customers,
    erase_customers,
)
from tillstar.jobs.fact_restatement import StoredFact
from tillstar.jobs.incremental_gate import IncrementalQualityGate
from tillstar.jobs.intake import StagingTracker
from tillstar.jobs.publish import publish_star
from tillstar.jobs.quality_gate import run_quality_gate
from tillstar.jobs.quarantine_repair import run_quarantine_repair
from tillstar.jobs.star_schema import StarFolders, run_star_schema
from tillstar.jobs.upserts import StoredOrders, StoredProfiles, StoredStores
from tillstar.jobs.warehouse import Warehouse
from tillstar.operators.history import NullRule
from tillstar.plans import catalog
from tillstar.quality.deliveries import audit_files
from tillstar.quality.gate import MAX_PRODUCT_ID, Gate
from tillstar.schemas import FEED_SCHEMAS
from tillstar.session import build_session
from tillstar.sources.landing import (
    DEPOT_FILE_GLOB,
    is_order_file,
    read_lines,
    stream_landing,
    write_landing,
)
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.tables import (
    Format,
    read_table,
    create_stream_reader,
    write_table,
)
from tillstar.star.dimensions import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    ProductDimension,
)
from tillstar.star.orders import get_accepted_orders, deduplicate_orders, parse_orders
from tillstar.streaming.corrections import CorrectionMatchStream
from tillstar.streaming.gate import DedupeStream, QualityGateStream
from tillstar.streaming.star import DimensionStream, FactStream
from tillstar.streaming.totals import CustomerTierStream, DailySalesStream

Arguments = argparse.Namespace
CommandResult = Mapping[str, object] | DataFrame | None

DIMENSIONS = {"product": PRODUCT_DIMENSION, "customer": CUSTOMER_DIMENSION}
ORDER_STREAMS = {
    "dedupe": DedupeStream,
    "daily-sales": DailySalesStream,
    "customer-tiers": CustomerTierStream,
    "dim-product": partial(DimensionStream, dimension=PRODUCT_DIMENSION),
    "dim-customer": partial(DimensionStream, dimension=CUSTOMER_DIMENSION),
}

# What each path argument names.
PATH_ARGUMENT_HELP = {
    "raw_orders": "Parquet table of order text with landing_date and landing_channel",
    "corrections": "Parquet table of order replacements and cancellations",
    "updates": "Parquet table of customer profile changes",
    "directory": "Parquet table of store directory entries",
    "landing": "root of the landing folders",
    "pattern": "pattern of the landing files, such as 'landing/date=*/channel=*/*.csv'",
    "staging": "folder of the orders that passed the gate",
    "quarantine": "folder of the orders that failed the gate",
    "journal": "folder in which this job records its steps",
    "keyed_star": "root of the Parquet star whose facts have version keys",
    "profile_history": "Parquet table of customer profile versions",
    "star": "root of the five star tables",
    "warehouse": "root of the published releases",
    "output": "root of what this job stores",
    "data": "folder with one <name>.parquet per input table",
}


def land(spark: SparkSession, args: Arguments) -> CommandResult:
    """Lay raw orders out as CSV in one landing folder per day and channel."""
    write_landing(_read_feed(spark, args.raw_orders, "raw_orders"), args.landing)


def audit(spark: SparkSession, args: Arguments) -> CommandResult:
    """Store a verdict on every landed file, and show how many files have each status."""
    write_table(
        audit_files(read_lines(spark, args.landing), args.files),
        args.output,
        Format.PARQUET,
    )
    return spark.read.parquet(args.output).groupBy("status").count()


def gate(spark: SparkSession, args: Arguments) -> CommandResult:
    """Check landing files, and replace staging and quarantine."""
    return run_quality_gate(
        spark,
        args.pattern,
        args.staging,
        args.quarantine,
        gate=_gate(args),
        file_format=args.format,
        replace_empty=args.replace_empty,
        allow_empty=args.allow_empty,
    )


def gate_new(spark: SparkSession, args: Arguments) -> CommandResult:
    """Add the landing folders that have not been loaded yet to staging and quarantine."""
    return {
        "load_no": IncrementalQualityGate(
            spark, args.landing, args.output, _gate(args), multi_line=args.multi_line
        ).run()
    }


def repair(spark: SparkSession, args: Arguments) -> CommandResult:
    """Move quarantined orders whose product id is merely misspelt to staging."""
    options = {"gate": _gate(args), "file_format": args.format}
    decisions = run_quarantine_repair(
        spark, args.staging, args.quarantine, args.journal, **options
    )
    return (
        decisions.agg(
            F.count("*").alias("checked"), F.count_if("released").alias("released")
        )
        .first()
        .asDict()
    )


def star(spark: SparkSession, args: Arguments) -> CommandResult:
    """Rebuild the four dimensions and the sales fact from staging."""
    return run_star_schema(
        spark,
        args.staging,
        args.star,
        file_format=args.format,
        products=ProductDimension(nulls=args.null_prices),
        drop_copies=args.drop_copies,
        drop_undated=args.drop_undated,
    )


def night(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run the gate and then the star build, continuing where a run of the same id stopped."""
    options = {
        "gate": _gate(args),
        "file_format": args.format,
        "allow_empty": args.allow_empty,
    }
    nightly.run_nightly(
        spark,
        args.pattern,
        args.output,
        args.run_id,
        stop_after=args.stop_after,
        **options,
    )


def load(spark: SparkSession, args: Arguments) -> CommandResult:
    """Carry the landing files that are new through the gate into a stored star, and show what changed."""
    warehouse = Warehouse(spark, args.output, _gate(args))
    return warehouse.report(warehouse.load(args.pattern) is not None)


def recall(spark: SparkSession, args: Arguments) -> CommandResult:
    """Take landing files back out of what `load` stored, and show what changed."""
    warehouse = Warehouse(spark, args.output)
    files = warehouse.loaded_files().filter(
        is_order_file(F.col("source_file"), args.files)
    )
    return warehouse.report(warehouse.recall(files) is not None)


def erase(spark: SparkSession, args: Arguments) -> CommandResult:
    """Erase the customers whose profile was deleted from staging, quarantine, the keyed star and profile history."""
    tables = build_customer_tables(
        args.staging,
        args.quarantine,
        args.keyed_star,
        args.profile_history,
        args.format,
    )
    return erase_customers(
        tables,
        get_deleted_customers(_read_feed(spark, args.updates, "customer_updates")),
        args.journal,
    )


def publish(spark: SparkSession, args: Arguments) -> CommandResult:
    """Load the star folders into typed tables of the Spark catalog."""
    return publish_star(
        StarFolders(spark, args.star, args.format), args.warehouse, args.database
    )


def merge_dimension(spark: SparkSession, args: Arguments) -> CommandResult:
    """Merge the staged orders that no earlier batch took into a stored versioned dimension."""
    stored = StoredDimension(spark, args.output, DIMENSIONS[args.dimension])
    _process_new_staging(spark, args, stored.merge)
    return stored.last_changes().groupBy("change").count()


def load_fact(spark: SparkSession, args: Arguments) -> CommandResult:
    """Add the staged orders that no earlier batch took to the stored fact, and correct facts whose versions moved."""
    stored = StoredFact(spark, args.output)
    _process_new_staging(spark, args, stored.load)
    return stored.last_changes().groupBy("change").count()


def upsert_orders(spark: SparkSession, args: Arguments) -> CommandResult:
    """Apply a batch of corrections to the stored orders, which the first run creates from the raw orders."""
    stored = StoredOrders(spark, args.output, _gate(args))
    orders = get_accepted_orders(
        _read_feed(spark, args.raw_orders, "raw_orders"),
        "landing_date",
        gate=_gate(args),
    )
    stored.create(deduplicate_orders(orders))
    stored.merge(
        args.batch_id, _read_feed(spark, args.corrections, "order_corrections")
    )


def upsert_profiles(spark: SparkSession, args: Arguments) -> CommandResult:
    """Apply a batch of changes to the stored customer profiles."""
    StoredProfiles(spark, args.output).merge(
        args.batch_id, _read_feed(spark, args.updates, "customer_updates")
    )


def upsert_stores(spark: SparkSession, args: Arguments) -> CommandResult:
    """Apply the store directory to the stored stores, which the first run creates from the star."""
    stored = StoredStores(spark, args.output)
    stored.create(StarFolders(spark, args.star, args.format).read("dim_store"))
    stored.merge(args.batch_id, _read_feed(spark, args.directory, "store_directory"))


def stream_gate(spark: SparkSession, args: Arguments) -> CommandResult:
    """Gate landing files as they appear."""
    job = QualityGateStream(spark, args.output, _gate(args))
    job.start(
        stream_landing(spark, args.pattern, args.files_per_batch),
        interval=args.interval,
    ).awaitTermination()


def stream_orders(spark: SparkSession, args: Arguments) -> CommandResult:
    """Keep a table up to date from the files that are added to the raw orders."""
    job = ORDER_STREAMS[args.table](spark, args.output, gate=_gate(args))
    job.start(
        _read_feed_stream(spark, args, args.raw_orders, "raw_orders"),
        interval=args.interval,
    ).awaitTermination()


def stream_facts(spark: SparkSession, args: Arguments) -> CommandResult:
    """Turn new raw orders into facts against the stored dimensions."""
    folders = StarFolders(spark, args.star, args.format)
    job = FactStream(
        spark,
        args.output,
        folders.read("dim_product"),
        folders.read("dim_customer"),
        _gate(args),
    )
    job.start(
        _read_feed_stream(spark, args, args.raw_orders, "raw_orders"),
        interval=args.interval,
    ).awaitTermination()


def stream_corrections(spark: SparkSession, args: Arguments) -> CommandResult:
    """Match new corrections with the landed orders that they refer to."""
    orders = _read_feed_stream(spark, args, args.raw_orders, "raw_orders")
    corrections = _read_feed_stream(spark, args, args.corrections, "order_corrections")
    job = CorrectionMatchStream(spark, args.output)
    job.start(orders, corrections, interval=args.interval).awaitTermination()
    if args.finish:
        job.finish()


def query(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run one of the ready-made queries, and store its result or show its first rows."""
    result = catalog.discover_queries()[args.name](spark, args.data)
    return (
        {"rows": write_table(result, args.output, args.format)}
        if args.output
        else result
    )


def _read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_table(spark, path, FEED_SCHEMAS[name], Format.PARQUET)


def _read_feed_stream(
    spark: SparkSession, args: Arguments, path: str, name: str
) -> DataFrame:
    return (
        create_stream_reader(spark, args.files_per_batch)
        .schema(FEED_SCHEMAS[name])
        .parquet(path)
    )


def _process_new_staging(
    spark: SparkSession, args: Arguments, apply: Callable[[str, DataFrame], None]
) -> None:
    intake = StagingTracker(spark, args.staging, args.output, args.format)
    intake.run(args.batch_id, lambda text: apply(args.batch_id, parse_orders(text)))


def _gate(args: Arguments) -> Gate:
    return Gate(
        last_product_id=args.last_product_id, exact_spelling=not args.any_spelling
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Its result has the chosen command's function in `command`."""
    stored, gated, landed, batched, streamed = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    stored.add_argument(
        "--format",
        type=Format,
        choices=list(Format),
        default=Format.CSV,
        help="of stored tables",
    )
    gated.add_argument(
        "--last-product-id",
        type=int,
        default=MAX_PRODUCT_ID,
        help="accept the products up to this",
    )
    gated.add_argument(
        "--any-spelling",
        action="store_true",
        help="accept product ids such as '007' and ' 7'",
    )
    landed.add_argument(
        "--allow-empty", action="store_true", help="do not fail if no order has landed"
    )
    batched.add_argument(
        "--batch-id",
        required=True,
        help="a batch is applied once, however often it is run",
    )
    streamed.add_argument(
        "--interval",
        help="keep running, with a batch this often; by default catch up and stop",
    )
    streamed.add_argument(
        "--files-per-batch",
        type=int,
        default=1_000,
        help="work off a backlog in batches this large",
    )

    parser = argparse.ArgumentParser(
        prog="tillstar", description="Order files in, trusted star schema out."
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add(
        command: Callable, paths: Sequence[str], *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        added = commands.add_parser(
            name, help=summary, description=summary, parents=options
        )
        for path in paths:
            added.add_argument(path, help=PATH_ARGUMENT_HELP[path])
        added.set_defaults(command=command)
        return added

    add(land, ["raw_orders", "landing"])

    auditing = add(audit, ["landing", "output"])
    auditing.add_argument(
        "--files",
        default=DEPOT_FILE_GLOB,
        help="pattern of the order files below the root",
    )

    gating = add(gate, ["pattern", "staging", "quarantine"], stored, gated, landed)
    gating.add_argument(
        "--replace-empty",
        action="store_true",
        help="also replace a side that has no rows",
    )

    adding = add(gate_new, ["landing", "output"], gated)
    adding.add_argument(
        "--multi-line",
        action="store_true",
        help="let quoted values span lines, as `land` writes them",
    )

    add(repair, ["staging", "quarantine", "journal"], stored, gated)

    building = add(star, ["staging", "star"], stored)
    building.add_argument(
        "--null-prices", type=NullRule, choices=list(NullRule), default=NullRule.RESTART
    )
    building.add_argument(
        "--drop-copies",
        action="store_true",
        help="keep one of each set of equal orders",
    )
    building.add_argument(
        "--drop-undated",
        action="store_true",
        help="leave out orders without a readable date",
    )

    running = add(night, ["pattern", "output"], stored, gated, landed)
    running.add_argument(
        "--run-id", required=True, help="names the run, for example by its date"
    )
    running.add_argument("--stop-after", choices=nightly.STAGES)

    add(load, ["pattern", "output"], gated)
    add(recall, ["output"]).add_argument(
        "--files", required=True, help="pattern of the files below the landing root"
    )
    add(
        erase,
        [
            "updates",
            "staging",
            "quarantine",
            "keyed_star",
            "profile_history",
            "journal",
        ],
        stored,
    )
    add(publish, ["star", "warehouse"], stored).add_argument(
        "--database", default="default"
    )

    merging = add(merge_dimension, ["staging", "output"], stored, batched)
    merging.add_argument("--dimension", choices=list(DIMENSIONS), required=True)

    add(load_fact, ["staging", "output"], stored, batched)
    add(upsert_orders, ["raw_orders", "corrections", "output"], gated, batched)
    add(upsert_profiles, ["updates", "output"], batched)
    add(upsert_stores, ["star", "directory", "output"], stored, batched)

    following = add(stream_orders, ["raw_orders", "output"], gated, streamed)
    following.add_argument("--table", choices=ORDER_STREAMS, required=True)

    add(stream_gate, ["pattern", "output"], gated, streamed)
    add(stream_facts, ["raw_orders", "star", "output"], stored, gated, streamed)

    matching = add(
        stream_corrections, ["raw_orders", "corrections", "output"], streamed
    )
    matching.add_argument(
        "--finish",
        action="store_true",
        help="both feeds have ended: settle what still waits",
    )

    queries = catalog.discover_queries()
    querying = add(query, ["data"], stored)
    querying.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    querying.add_argument("--output", help="folder for the result")
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "queries:\n" + "\n".join(
        f"  {name}: {inspect.getdoc(run)}" for name, run in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its report: counts as a line of JSON, a table by its first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with scratch_scope():
        report = args.command(build_session(), args)
        if isinstance(report, DataFrame):
            report.show(truncate=False)
        elif report is not None:
            print(json.dumps(report))
