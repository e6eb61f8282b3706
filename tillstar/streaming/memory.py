"""Date-indexed state store for a stream's recent orders."""

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstar.sources.batch_store import Batch

# Days are counted from the Unix epoch (1970-01-01). This sentinel is earlier than any valid date.
MIN_DAY_SENTINEL = -(2**30)


class DailyStateStore:
    """Stores rows with a `landing_date`. Each batch appends its rows once, and later batches never rewrite them.

    A small index records the date range of each retained batch, so a range query reads only the batches that
    overlap it. Eviction removes whole batches.
    """

    def __init__(self, batch: Batch, table: str, rows: DataFrame):
        """Append this batch's rows to `table` and expose them as `new`."""
        self._batch = batch
        self._table = table
        self._earlier = (
            batch.previous.read(f"{table}_days").collect() if batch.previous else []
        )
        observation = Observation()
        landing_day = F.unix_date("landing_date")
        self.new = batch.append(
            table,
            rows.observe(
                observation,
                F.min(landing_day).alias("first"),
                F.max(landing_day).alias("last"),
            ),
        )
        self.first_day, self.last_day = (
            or_before_all(observation.get[metric]) for metric in ("first", "last")
        )

    def earlier(self, first_day: int, last_day: int) -> DataFrame:
        """Return rows from previous batches that landed between `first_day` and `last_day`, inclusive."""
        batch_numbers = [
            batch_no
            for batch_no, min_day, max_day in self._earlier
            if min_day <= last_day and max_day >= first_day
        ]
        rows = (
            self._batch.read_additions(self._table, batch_numbers).drop("batch_no")
            if batch_numbers
            else self.new.limit(0)
        )
        return rows.filter(
            F.col("landing_date").between(
                *map(F.date_from_unix_date, map(F.lit, (first_day, last_day)))
            )
        )

    def forget_before(self, day: int) -> None:
        """Evict previous batches that end before `day` and write the index. Must be called at the end of every batch.

        The current batch may still fail and be retried, so `day` must not be later than the earliest day it reads.
        """
        retained_batches = [(self._batch.number, self.first_day, self.last_day)]
        for batch_no, min_day, max_day in self._earlier:
            if max_day < day:
                self._batch.empty_addition(self._table, batch_no)
            else:
                retained_batches.append((batch_no, min_day, max_day))
        batch_index = pa.table(
            list(zip(*retained_batches)), names=["batch", "first_day", "last_day"]
        )
        self._batch.replace(
            f"{self._table}_days",
            self._batch.spark.createDataFrame(batch_index).coalesce(1),
        )


def or_before_all(day: int | None) -> int:
    """Return `day`, or `MIN_DAY_SENTINEL` if it is None."""
    return MIN_DAY_SENTINEL if day is None else day
