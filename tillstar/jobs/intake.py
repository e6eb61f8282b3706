"""Process new data in a growing staging area exactly once per job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.schemas import RAW_ORDER_SCHEMA, TEXT
from tillstar.sources import filesystem
from tillstar.sources.ledger import MarkerLedger
from tillstar.sources.tables import Format, read_table, create_string_df

_STEPS = ("choose", "apply")
_PARTS_SCHEMA = StructType().add("part", TEXT)


class StagingTracker:
    """Tracks which staging loads and files a job has processed, checkpointing them under the job's root.

    An incremental gate load is tracked by its directory and picked up only once it is complete. All other files are
    tracked individually. Spark gives each output file a unique name, so an overwritten staging area is entirely new.
    """

    def __init__(
        self,
        spark: SparkSession,
        staging_path: str,
        job_root: str,
        file_format: Format = Format.CSV,
    ):
        self._spark = spark
        self._staging_path = filesystem.qualify_path(spark, staging_path)
        self._file_format = file_format
        self._ledger = MarkerLedger(spark, f"{job_root}/_intakes")
        self._parts_path = f"{job_root}/taken_parts"

    def run(self, batch_id: str, process_batch: Callable[[DataFrame], None]) -> None:
        """Call `process_batch` on the unprocessed raw staged orders. An interrupted batch resumes with the same files."""
        intake_no = len(self._ledger) // len(_STEPS) + 1
        manifest_path = f"{self._parts_path}/intake_no={intake_no}"

        def write_manifest() -> None:
            if not filesystem.exists(self._spark, self._staging_path):
                raise FileNotFoundError(
                    f"there is no staging area at {self._staging_path}"
                )
            paths_df = create_string_df(
                self._spark, "part", self._parts(self._staging_path)
            )
            if intake_no > 1:
                processed_df = (
                    self._spark.read.schema(_PARTS_SCHEMA)
                    .parquet(self._parts_path)
                    .filter(F.col("intake_no") < intake_no)
                )
                paths_df = paths_df.join(processed_df, "part", "anti")
            paths_df.write.parquet(manifest_path, "overwrite")

        def process_files() -> None:
            paths = [
                filesystem.escape_glob(row.part)
                for row in self._spark.read.parquet(manifest_path).collect()
            ]
            process_batch(
                read_table(
                    self._spark,
                    paths,
                    RAW_ORDER_SCHEMA,
                    self._file_format,
                    recursiveFileLookup=True,
                )
            )

        self._ledger.run_in_turn(
            batch_id, dict(zip(_STEPS, (write_manifest, process_files)))
        )

    def _parts(self, path: str) -> list[str]:
        if not filesystem.is_directory(self._spark, path):
            return [path]
        names = filesystem.list_names(self._spark, path)
        if path.rpartition("/")[2].startswith("load_no="):
            return [path] if "_SUCCESS" in names else []
        return [
            part
            for name in names
            if not name.startswith(("_", "."))
            for part in self._parts(f"{path}/{name}")
        ]
