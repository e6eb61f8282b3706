"""A durable record of completed work that lets a job resume after an interruption at any point."""

import logging
from collections.abc import Callable, Mapping
from urllib.parse import quote

from pyspark.sql import SparkSession

from tillstar.sources import filesystem

log = logging.getLogger(__name__)


class MarkerLedger:
    """A set of names persisted as empty marker files in one directory. Supports only one writer at a time.

    A writer creates a numbered intent file before each marker. The marker count is cached and refreshed only when
    another writer has created the next intent file, so a stream's per-batch cost does not grow with its history.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._folder = directory
        self._count: int | None = None

    def __contains__(self, name: str) -> bool:
        return filesystem.exists(self._spark, self._marker(name))

    def __len__(self) -> int:
        if self._count is None or filesystem.exists(
            self._spark, self._announcement(self._count + 1)
        ):
            self._count = filesystem.count_matches(
                self._spark, f"{filesystem.escape_glob(self._folder)}/done-*"
            )
        return self._count

    def record(self, name: str) -> None:
        """Mark a unit of work as completed."""
        sequence_number = len(self) + 1
        if not filesystem.exists(self._spark, self._announcement(sequence_number)):
            filesystem.create_marker(self._spark, self._announcement(sequence_number))
        filesystem.create_marker(self._spark, self._marker(name))
        self._count = sequence_number
        log.info("finished %s, recorded in %s", name, self._folder)

    def has_step(self, run_id: str, step_name: str) -> bool:
        """Return whether the run has completed the given step."""
        return f"{run_id}-{step_name}" in self

    def run_steps(
        self,
        run_id: str,
        steps: Mapping[str, Callable[[], object]],
        stop_after: str | None = None,
    ) -> None:
        """Execute the run's pending steps in order, up to and including `stop_after` if given.

        An interrupted step is rerun from the start, so each step must be idempotent and overwrite its output.
        """
        if stop_after is not None and stop_after not in steps:
            raise ValueError(
                f"unknown step {stop_after!r}; the steps are {', '.join(steps)}"
            )
        for name, step in steps.items():
            if self.has_step(run_id, name):
                log.info("skipping %s-%s, which finished earlier", run_id, name)
            else:
                step()
                self.record(f"{run_id}-{name}")
            if name == stop_after:
                return

    def run_in_turn(
        self,
        run_id: str,
        steps: Mapping[str, Callable[[], object]],
        stop_after: str | None = None,
    ) -> None:
        """Like `run_steps`, but for dependent runs: a new run cannot start while another is incomplete."""
        if len(self) % len(steps) and not self.has_step(run_id, next(iter(steps))):
            raise RuntimeError(
                f"an earlier run was cut off; start it again before {run_id!r}"
            )
        self.run_steps(run_id, steps, stop_after)

    def _announcement(self, sequence_number: int) -> str:
        return f"{self._folder}/next-{sequence_number}"

    def _marker(self, name: str) -> str:
        return f"{self._folder}/done-{quote(name, safe='')}"
