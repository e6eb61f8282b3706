"""Point-in-time joins that enrich each row with the attributes of the version valid on its date.

Every input row appears exactly once, with nulls if no version matches. Null keys, null dates and versions without
`valid_from` never match. Versions of a key must not overlap; use `periods.resolve_overlaps` to ensure this.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillstar.operators.history import get_attribute_columns, effective_version
from tillstar.operators.joins import LookupTable

# The range join compares each row with every version of its key, which is only cheap up to about this many versions.
SHORT_HISTORY = 200

_VALIDITY_ALIASES = {"valid_from": "_first_day", "valid_to": "_last_day"}


class PointInTimeLookup:
    """An SCD2 lookup that is materialized and sized once, and selects a join strategy based on history length.

    If every key has few versions, it uses a range join on the key and validity period. Longer histories use
    `as_of_join`, whose per-row cost does not grow with the number of versions per key. In both cases `LookupTable`
    chooses between a broadcast and a salted shuffle join. See that class for the meaning of `row_count`.
    """

    def __init__(
        self, history: DataFrame, key: str, day: str, row_count: str | None = None
    ):
        observation = Observation()
        numbered = history.withColumn(
            "_nth", F.row_number().over(Window.partitionBy(key).orderBy("valid_from"))
        )
        versions = numbered.observe(observation, F.max("_nth").alias("longest")).drop(
            "_nth"
        )
        self._key = key
        self._day = day
        self._versions = LookupTable(
            versions.withColumnsRenamed(_VALIDITY_ALIASES), [key], row_count
        )
        self._is_short = (observation.get["longest"] or 0) <= SHORT_HISTORY

    def starts(self) -> DataFrame:
        """Return the `valid_from` of every version in the materialized history."""
        return self._versions.table.select(
            F.col(_VALIDITY_ALIASES["valid_from"]).alias("valid_from")
        )

    def add_to(self, df: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
        """Add the matching version's attributes to `df`. `keys_from` is a cheaper source of the same keys and dates."""
        start_col, end_col = _VALIDITY_ALIASES.values()
        if self._is_short:
            is_in_range = F.col(self._day).between(
                F.col(start_col), F.coalesce(end_col, self._day)
            )
            return self._versions.add_to(df, is_in_range, self._day, keys_from).drop(
                start_col, end_col
            )
        history = self._versions.table.withColumnsRenamed(
            {alias: name for name, alias in _VALIDITY_ALIASES.items()}
        )
        return as_of_join(df, history, self._key, self._day, keys_from)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    day: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Resolve the version for each distinct key and date using a union and window, then join the result to `df`.

    The window processes at most two rows per key and calendar day, so hot keys do not skew it.
    """
    attrs = get_attribute_columns(history, [key])
    key_dates = (
        (df if keys_from is None else keys_from)
        .groupBy(key, day)
        .agg(F.count("*").alias("_rows"))
    )
    version_starts = history.dropna(subset=[key, "valid_from"]).select(
        key,
        F.col("valid_from").alias(day),
        F.struct("valid_to", *attrs).alias("_version"),
    )
    versions_first_window = Window.partitionBy(key).orderBy(
        day, F.col("_rows").asc_nulls_first()
    )
    resolved = (
        key_dates.unionByName(version_starts, allowMissingColumns=True)
        .withColumn(
            "_version", effective_version("_version", day, versions_first_window)
        )
        .filter(F.col("_rows").isNotNull())
        .select(key, day, "_rows", *[f"_version.{name}" for name in attrs])
    )
    return LookupTable(resolved, [key, day], row_count="_rows").add_to(df)
