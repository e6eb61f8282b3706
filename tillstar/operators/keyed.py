"""Per-key deduplication, upserts and row replication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import join_null_safe
from tillstar.session import get_shuffle_partitions


def nulls_last(columns: Sequence[str]) -> list[Column | str]:
    """Return sort expressions for `first_per_key` that order by the given columns ascending, with nulls last."""
    return [expr for name in columns for expr in (F.isnull(name), name)]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return the first row per key in `order_by` order, along with any additional per-key aggregates.

    Uses an aggregation instead of a window, so each task reduces a hot key to one row before the shuffle. Ties are
    broken by the remaining columns, so the result does not depend on input order.
    """
    return _pick(df, keys, F.min, order_by, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Like `first_per_key`, but return the last row. Nulls sort before all other values."""
    return _pick(df, keys, F.max, order_by, aggs)


def _pick(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    order_by: Sequence[Column | str],
    aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    sort_exprs = [
        expr if isinstance(expr, str) else expr.alias(f"_term_{i}")
        for i, expr in enumerate(order_by)
    ]
    sort_cols = {expr for expr in order_by if isinstance(expr, str)}
    sortable_row = F.struct(
        *sort_exprs, *[name for name in value_cols if name not in sort_cols]
    )
    deduped = df.groupBy(*keys).agg(agg_func(sortable_row).alias("_row"), *aggs)
    return deduped.select(
        *keys,
        *[f"_row.{name}" for name in value_cols],
        *deduped.drop(*keys, "_row").columns,
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matching rows in `target` with `updates` and insert new keys. Both must have one row per key."""
    return join_null_safe(target, updates.select(*keys), keys, "anti").unionByName(
        updates
    )


def upsert_latest(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert any number of updates per key, keeping the existing or updated row that is latest by `version_cols`."""
    updated_keys = updates.select(*keys).distinct()
    matched_df = join_null_safe(target, updated_keys, keys, "semi")
    unchanged_df = join_null_safe(target, updated_keys, keys, "anti")
    return unchanged_df.unionByName(
        last_per_key(matched_df.unionByName(updates), keys, version_cols)
    )


def replicate_rows(
    df: DataFrame, count_col: str, chunk_rows: int = 10_000
) -> DataFrame:
    """Repeat each row by its value in `count_col`, which must be positive. Large counts are split across tasks."""
    value_cols = [name for name in df.columns if name != count_col]
    chunk_starts = F.sequence(
        F.lit(0).cast("bigint"), F.col(count_col) - 1, F.lit(chunk_rows).cast("bigint")
    )
    # Without an explicit partition count, Spark would size partitions by the small input, not the exploded output.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunks = df.withColumn("_start", F.explode(chunk_starts)).repartition(
        num_partitions, *value_cols, "_start"
    )
    chunk_length = F.least(F.col(count_col) - F.col("_start"), F.lit(chunk_rows)).cast(
        "int"
    )
    return chunks.select(
        *value_cols, F.explode(F.array_repeat(F.lit(0), chunk_length))
    ).select(value_cols)
