"""Base class for streaming jobs, providing checkpointing and exactly-once micro-batch writes."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.quality.gate import DEFAULT_GATE, Gate
from tillstar.session import default_settings, get_local_settings
from tillstar.sources import filesystem
from tillstar.sources.batch_store import Batch, BatchStore
from tillstar.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


class StreamJob(ABC):
    """A streaming job with its checkpoint and output tables under one root. Restarting with the same root resumes it.

    Set `has_large_state` if state grows with the number of orders or customers. It is then kept in RocksDB instead of
    on the heap, unless the session configures its own state store provider.
    """

    output_mode = "append"
    has_large_state = False

    def __init__(self, spark: SparkSession, root: str, gate: Gate = DEFAULT_GATE):
        self._spark = spark
        self._gate = gate
        self._checkpoint = f"{root}/_checkpoint"
        self._store = BatchStore(spark, root)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the input streams."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch of `transform` output."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '1 minute'. If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._write_once)
        )
        with default_settings(
            self._spark, get_local_settings(self._spark) | self._state_settings()
        ):
            return writer.start()

    def _state_settings(self) -> dict[str, str]:
        if not self.has_large_state:
            return {}
        if filesystem.uses_custom_local_filesystem(self._spark, self._checkpoint):
            log.warning(
                "state stays on the heap: RocksDB cannot write to %s through fs.file.impl",
                self._checkpoint,
            )
            return {}
        log.info(
            "state is kept on disk, unless the session or the checkpoint names another store"
        )
        return _ROCKSDB_STATE_SETTINGS

    def _write_once(self, batch_df: DataFrame, epoch_id: int) -> None:
        batch_id = f"epoch-{epoch_id}"
        if batch_id in self._store:
            # The output was written but not checkpointed. Consume the rows anyway so Spark updates its state store.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope(), self._store.new_batch(batch_id) as batch:
            self.write(batch_df, batch)
