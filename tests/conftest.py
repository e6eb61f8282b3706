import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import odd_tables
from tests.support import raw_orders, table
from tillstar.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from tillstar.plans import catalog
from tillstar.schemas import FEED_SCHEMAS
from tillstar.session import build_session
from tillstar.sources.ledger import MarkerLedger
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.tables import read_feed

# Disable broadcast joins and treat any key with four or more rows as a hot key.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_SETTING: "-1",
    HOT_KEY_ROWS_SETTING: "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Without Hadoop's native library, the default manager spawns several processes for each file it renames.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def scratch():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(scope="session")
def odd_orders(spark, odd_dir):
    return read_feed(spark, odd_dir, "raw_orders")


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Run a catalog query on raw orders built by overriding fields of a valid order, plus any additional tables."""

    def run_query(query: str, *overrides: dict, **tables: list):
        feed_dir = tmp_path_factory.mktemp("feeds")
        feeds = {
            name: table(spark, rows, FEED_SCHEMAS[name])
            for name, rows in tables.items()
        }
        for name, df in (feeds | {"raw_orders": raw_orders(spark, *overrides)}).items():
            df.coalesce(1).write.parquet(f"{feed_dir}/{name}.parquet")
        return catalog.discover_queries()[query](spark, str(feed_dir))

    return run_query


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def apply_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, configure):
    """Run a test twice: with broadcast joins (small tables) and with salted joins (large tables)."""
    if request.param == "salted":
        configure(LARGE_DATA_CONF)


@pytest.fixture
def cut_off(monkeypatch):
    """Inside `with cut_off():`, crash a job after it writes its data, at the point where it records the commit marker."""
    original_record = MarkerLedger.record

    @contextmanager
    def inject_crash(after_recording: bool = False):
        def failing_record(ledger: MarkerLedger, name: str) -> None:
            if after_recording:
                original_record(ledger, name)
            raise InterruptedError("crash made up for the test")

        with monkeypatch.context() as patch:
            patch.setattr(MarkerLedger, "record", failing_record)
            with pytest.raises(
                (InterruptedError, StreamingQueryException), match="crash made up"
            ):
                yield

    return inject_crash


@pytest.fixture
def rows_read(spark, monkeypatch):
    """`rows_read(module, path)` returns an accumulator counting the rows `module` subsequently reads from `path`."""

    def track_reads(module, tracked_path):
        counter = spark.sparkContext.accumulator(0)
        read_table = module.read_table
        count_row_udf = F.udf(lambda _: counter.add(1) is None, "boolean")

        def counting_read_table(session, path, *args, **kwargs):
            df = read_table(session, path, *args, **kwargs)
            return (
                df.filter(count_row_udf(df.columns[0]))
                if path == str(tracked_path)
                else df
            )

        monkeypatch.setattr(module, "read_table", counting_read_table)
        return counter

    return track_reads


@pytest.fixture
def condense_often(monkeypatch):
    """Compact appended tables every second batch."""
    monkeypatch.setattr("tillstar.sources.batch_store.CONDENSE_EVERY", 2)
