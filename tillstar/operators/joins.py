"""Skew-aware joins for inputs where a single key may account for a large share of the rows."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Tables up to this estimated in-memory size are broadcast. The session setting overrides the default.
BROADCAST_BYTES_SETTING = "spark.tillstar.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Keys with more rows than this are salted into buckets of about this size. The session setting overrides the default.
HOT_KEY_ROWS_SETTING = "spark.tillstar.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Caps both the number of salted keys and the salt buckets per key. A key or bucket affected by the cap holds at most
# 1/MAX_SPLITS of the rows, so this bounds the broadcast and replication without leaving skew.
MAX_SPLITS = 10_000

# Use a shuffle hash join, which avoids a sort, as long as the lookup size per partition is within this limit.
HASH_TABLE_BYTES = 64 * 2**20


class LookupTable:
    """A lookup table that is materialized and sized once, and can then be left-joined to inputs of any size.

    If its estimated size is within the broadcast threshold, it is broadcast and the input is not shuffled. Otherwise
    both sides are shuffled by join key and salt: input rows with a hot key are distributed across many salts, and the
    matching lookup rows are replicated to each one. Null keys never match, and their rows are salted as well.

    If the table was aggregated from the same input it will be joined to and contains every hot key, `row_count` can
    name its column of per-key row counts. This skips the scan that detects hot keys. The column is not included in
    the join output.

    Set `grows` for a table that scales with the input. It is never broadcast, so its plan is the same at any size.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        row_count: str | None = None,
        grows: bool = False,
    ):
        self._spark = table.sparkSession
        self._keys = list(keys)
        self._row_count = row_count
        self._grows = grows
        lookup_schema = StructType(
            [field for field in table.schema if field.name != row_count]
        )
        self._stored, (size_bytes, self._most_rows_of_a_key) = materialize_with_metrics(
            table,
            F.sum(_estimate_row_bytes(lookup_schema)),
            F.max(row_count or F.lit(0)),
        )
        self._bytes = size_bytes or 0
        self.table = self._stored.select(lookup_schema.names)

    def add_to(
        self,
        df: DataFrame,
        condition: Column | None = None,
        spread_by: str | None = None,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Left-join the lookup's non-key columns to `df` on the join keys and the optional condition.

        `spread_by` can name a column that varies within a hot key, to distribute its rows more evenly across salts.
        `keys_from` can be a DataFrame with the same keys as `df` that is cheaper to read, such as `df` before an
        earlier join. It is then used for hot key detection, so `df` is computed only once.
        """
        keys = self._keys
        is_small = not self._grows and self._bytes <= get_broadcast_threshold(
            self._spark
        )
        log.info(
            "%s %d bytes to join on %s",
            "broadcasting" if is_small else "shuffling",
            self._bytes,
            ", ".join(keys),
        )
        if is_small:
            lookup_df = F.broadcast(self.table)
        else:
            df, lookup_df = self._salted(
                df, spread_by, df if keys_from is None else keys_from
            )
            keys = [*keys, "_salt"]
            fits_in_memory = (
                self._bytes <= get_shuffle_partitions(self._spark) * HASH_TABLE_BYTES
            )
            lookup_df = lookup_df.hint("shuffle_hash" if fits_in_memory else "merge")
        aliases = {key: f"_entry_{key}" for key in keys}
        join_conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
        if condition is not None:
            join_conditions.append(condition)
        return df.join(
            lookup_df.withColumnsRenamed(aliases), join_conditions, "left"
        ).drop("_salt", *aliases.values())

    def _salted(
        self, df: DataFrame, spread_by: str | None, keys_from: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the input and the lookup table, each with a `_salt` column.

        An input row's salt is derived from its partition ID. Unlike a random salt, this is stable across task
        retries, and unlike a row hash, it also distributes exact duplicates.
        """
        threshold = get_hot_key_threshold(self._spark)
        if self._row_count and (self._most_rows_of_a_key or 0) <= threshold:
            df, lookup_df = (
                side.withColumn("_parts", F.lit(1)) for side in (df, self.table)
            )
        else:
            hot_keys = F.broadcast(self._hot_keys(keys_from, threshold))
            df, lookup_df = (
                side.join(hot_keys, self._keys, "left").select(*side.columns, "_parts")
                for side in (df, self.table)
            )
        num_salts = F.coalesce("_parts", F.lit(1))
        raw_salt = (
            F.hash(F.spark_partition_id(), spread_by)
            if spread_by
            else F.spark_partition_id()
        )
        salt = F.when(reduce(or_, map(F.isnull, self._keys)), raw_salt).otherwise(
            F.pmod(raw_salt, num_salts)
        )
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        return df.withColumn("_salt", salt).drop("_parts"), lookup_df.withColumn(
            "_salt", all_salts
        ).drop("_parts")

    def _hot_keys(self, df: DataFrame, threshold: int) -> DataFrame:
        if self._row_count:
            hot_lookup_df = self._stored.filter(F.col(self._row_count) > threshold)
            key_counts = hot_lookup_df.groupBy(self._keys).agg(
                F.max(self._row_count).alias("count")
            )
        else:
            key_counts = (
                df.groupBy(self._keys).count().filter(F.col("count") > threshold)
            )
        num_salts = F.least(F.ceil(F.col("count") / threshold), F.lit(MAX_SPLITS)).cast(
            "int"
        )
        top_keys = key_counts.orderBy(F.desc("count"), *self._keys).limit(MAX_SPLITS)
        return top_keys.select(*self._keys, num_salts.alias("_parts"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    variable_sizes = (
        _estimate_variable_bytes(F.col(field.name), field.dataType) for field in schema
    )
    fixed_size = F.lit(8 + 8 * len(schema)).cast("bigint")
    return reduce(
        add,
        [F.coalesce(size, F.lit(0)) for size in variable_sizes if size is not None],
        fixed_size,
    )


def _estimate_variable_bytes(value: Column, data_type: DataType) -> Column | None:
    if isinstance(data_type, StringType | BinaryType):
        return F.octet_length(value)
    if isinstance(data_type, ArrayType | MapType | StructType):
        return 32 + 2 * F.octet_length(value.cast("string"))
    return None
