"""Suggest data quality rules for string columns by profiling past deliveries.

Rules are inferred from the past rows only and then validated against the recent rows. The rule kinds are:

- `present`: the column is neither null nor empty.
- `unique`: the column has no duplicate values.
- `domain`: the value is in the set of frequent values, which may be of any size.
- `format`: the value matches one of the frequent patterns.
- `range`: the value is a number between a lower and an upper bound.
- `dependency`: the column is functionally dependent on another column.

All kinds except `dependency` are derived from a single table of row counts per column and value.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.text import empty_as_null, parse_decimal
from tillstar.operators.filters import drop_null_rows
from tillstar.operators.keyed import first_per_key
from tillstar.operators.ranks import compute_value_ranks
from tillstar.operators.rules import Rules
from tillstar.sources.scratch import materialize

# Support is the fraction of rows that satisfy a rule. A rule is suggested if its past support reaches the minimum,
# and confirmed if its recent support is at most MAX_SUPPORT_DROP lower.
MIN_SUPPORT = 0.95
MIN_DEPENDENCY_SUPPORT = 0.85
MAX_SUPPORT_DROP = 0.02

# The rarest values or patterns that together account for this fraction of the rows are treated as noise.
NOISE_FRACTION = 0.01

# This fraction of the rows at each end of a numeric range is treated as outliers.
TAIL_FRACTION = 0.002

# A rule with more allowed values or patterns than this gets no SQL condition; they are only listed in `choices`.
MAX_CONDITION_LENGTH = 1_000

# A column with less entropy (in bits) is nearly constant, so any other column would appear to determine it.
_MIN_ENTROPY = 0.8

_PERIODS = ("past", "recent")

# A candidate rule lists either a column's literal values (looseness -1) or its patterns, from strict (0) to loose.
_CANDIDATE_KEY = ("column_name", "looseness")
_REGEX_METACHARACTERS = r"[\\\[\](){}.*+?^$|]"


@dataclass(frozen=True)
class RuleSuggestions:
    """Suggested rules and their allowed values.

    `rules` has one row per suggested rule, with the fraction of `past_rows` and of `recent_rows` that satisfy it.
    `condition` is a Spark SQL predicate that valid rows satisfy; it is null for rules that span multiple rows or have
    too many `choices` to inline. Rules other than `present` are evaluated on non-empty values only. `confirmed` is
    true if the rule also holds on the recent rows. Each skipped column pair is listed as an `untried_dependency`,
    with the reason in `not_tried`.

    `choices` has one row per `column_name`, `kind` and allowed `value` of the domain and format rules.
    """

    rules: DataFrame
    choices: DataFrame


def suggest_rules(
    past_df: DataFrame, recent_df: DataFrame, columns: Sequence[str]
) -> RuleSuggestions:
    """Infer rules from the past rows and validate them against the recent rows."""
    normalised_cols = [empty_as_null(F.col(name)).alias(name) for name in columns]
    combined_df = past_df.select(
        *normalised_cols, F.lit(1).alias("past"), F.lit(0).alias("recent")
    ).union(recent_df.select(*normalised_cols, F.lit(0), F.lit(1)))
    unpivoted_df = combined_df.unpivot(
        list(_PERIODS), list(columns), "column_name", "value"
    )
    counts_df = materialize(
        unpivoted_df.groupBy("column_name", "value").agg(*_period_row_counts())
    )
    values_df = counts_df.dropna(subset="value")
    stats_df = materialize(_summarise_columns(values_df))
    choices_df = materialize(
        _filter_frequent_values(
            values_df.withColumn("looseness", F.lit(-1)).unionByName(
                _count_patterns(values_df)
            ),
            stats_df,
        )
    )
    selected_df = materialize(_select_domains_and_formats(choices_df))
    pairs = permutations(sorted(stats_df.take(len(columns))), 2)
    skip_reasons = {
        (source.column_name, target.column_name): _get_dependency_skip_reason(
            source, target
        )
        for source, target in pairs
    }
    suggestion_dfs = [
        _suggest_presence_rules(counts_df),
        _suggest_uniqueness_rules(stats_df),
        _suggest_domain_and_format_rules(selected_df, choices_df),
        _suggest_range_rules(values_df, stats_df),
        _suggest_dependency_rules(
            combined_df, [pair for pair, reason in skip_reasons.items() if not reason]
        ),
        _report_skipped_dependencies(
            past_df.sparkSession,
            [(*pair, reason) for pair, reason in skip_reasons.items() if reason],
        ),
    ]

    support_cols = {
        f"{period}_support": F.try_divide(period, f"{period}_rows")
        for period in _PERIODS
    }
    scored_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), suggestion_dfs
    ).withColumns(support_cols)
    min_support = F.when(
        F.col("kind") == "dependency", MIN_DEPENDENCY_SUPPORT
    ).otherwise(MIN_SUPPORT)
    is_confirmed = F.col("recent_support") >= F.col("past_support") - MAX_SUPPORT_DROP
    rules_df = scored_df.filter(
        (F.col("past_support") >= min_support) | F.col("not_tried").isNotNull()
    ).select(
        "column_name",
        "kind",
        "depends_on",
        "condition",
        "choices",
        "past_rows",
        "past_support",
        "recent_rows",
        "recent_support",
        is_confirmed.eqNullSafe(True).alias("confirmed"),
        "not_tried",
    )
    allowed_values_df = choices_df.join(
        F.broadcast(selected_df.select(*_CANDIDATE_KEY, "kind")), list(_CANDIDATE_KEY)
    )
    return RuleSuggestions(
        rules_df, allowed_values_df.select("column_name", "kind", "value")
    )


def as_rules(suggestions_df: DataFrame) -> Rules:
    """Convert suggestions with a condition (at most four per column) to rules for `flag_violations` and `run_rules`."""
    rows = (
        suggestions_df.dropna(subset="condition")
        .select("column_name", "kind", "condition")
        .collect()
    )
    return {
        f"{column}_{kind}": ~F.expr(condition)
        for column, kind, condition in sorted(rows)
    }


def _period_row_counts(
    condition: Column | None = None, suffix: str = ""
) -> list[Column]:
    """Return aggregate expressions that count the rows of each period, optionally filtered by a condition."""
    predicate = F.lit(True) if condition is None else condition
    return [
        F.sum(F.when(predicate, F.col(period)).otherwise(0)).alias(period + suffix)
        for period in _PERIODS
    ]


def _build_suggestion(
    counts_df: DataFrame,
    kind: str,
    template: str | None = None,
    *template_args: Column | str,
) -> DataFrame:
    condition = (
        F.format_string(template, "column_name", *template_args)
        if template
        else F.lit(None).cast("string")
    )
    suggestions_df = counts_df.withColumns(
        {"kind": F.lit(kind), "condition": condition}
    )
    return suggestions_df.select(
        "column_name", "kind", "condition", *_PERIODS, "past_rows", "recent_rows"
    )


def _quote_sql_string(text: Column) -> Column:
    return F.concat(F.lit("'"), F.regexp_replace(text, r"['\\]", r"\\$0"), F.lit("'"))


def _summarise_columns(values_df: DataFrame) -> DataFrame:
    """Return one row of statistics per column with any non-empty past value. The result is small enough to broadcast."""
    past_count = F.col("past")
    stats_df = values_df.groupBy("column_name").agg(
        *_period_row_counts(suffix="_rows"),
        *[
            F.count_if(F.col(period) > 0).alias(f"{period}_values")
            for period in _PERIODS
        ],
        (
            F.log2(F.sum(past_count))
            - F.try_divide(F.sum(past_count * F.log2(past_count)), F.sum(past_count))
        ).alias("entropy"),
    )
    return stats_df.filter(F.col("past_rows") > 0)


def _suggest_presence_rules(counts_df: DataFrame) -> DataFrame:
    non_null_counts_df = counts_df.groupBy("column_name").agg(
        *_period_row_counts(F.col("value").isNotNull()),
        *_period_row_counts(suffix="_rows"),
    )
    return _build_suggestion(non_null_counts_df, "present", "coalesce(%s, '') <> ''")


def _suggest_uniqueness_rules(stats_df: DataFrame) -> DataFrame:
    return _build_suggestion(
        stats_df.withColumnsRenamed(
            {f"{period}_values": period for period in _PERIODS}
        ),
        "unique",
    )


def _filter_frequent_values(counts_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Drop values or patterns that are rare enough to be noise. Those seen only once are always dropped.

    Values with the same frequency are kept or dropped together. A column of n rows has fewer than sqrt(2n) distinct
    frequencies, which bounds the size of each window partition.
    """
    frequencies_df = counts_df.groupBy(*_CANDIDATE_KEY, "past").agg(
        F.sum("past").alias("rows")
    )
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy(*_CANDIDATE_KEY).orderBy("past")
    )
    cumulative_df = frequencies_df.withColumn("as_rare", cumulative_rows).join(
        F.broadcast(stats_df), "column_name"
    )
    frequent_df = cumulative_df.filter(
        (F.col("as_rare") > NOISE_FRACTION * F.col("past_rows")) & (F.col("past") > 1)
    )
    min_counts_df = frequent_df.groupBy(
        *_CANDIDATE_KEY, "past_rows", "recent_rows"
    ).agg(F.min("past").alias("floor"))
    return counts_df.join(F.broadcast(min_counts_df), list(_CANDIDATE_KEY)).filter(
        F.col("past") >= F.col("floor")
    )


def _select_domains_and_formats(choices_df: DataFrame) -> DataFrame:
    """Select at most one domain and one format per column from the candidates with enough support.

    Prefer the candidate with the fewest choices, then the strictest.
    """
    kind = F.when(F.col("looseness") < 0, "domain").otherwise("format").alias("kind")
    candidates_df = choices_df.groupBy(
        *_CANDIDATE_KEY, kind, "past_rows", "recent_rows"
    ).agg(F.count("*").alias("choices"), *_period_row_counts())
    supported_df = candidates_df.filter(
        F.col("past") >= MIN_SUPPORT * F.col("past_rows")
    )
    return first_per_key(
        supported_df, ["column_name", "kind"], ["choices", "looseness"]
    )


def _suggest_domain_and_format_rules(
    selected_df: DataFrame, choices_df: DataFrame
) -> DataFrame:
    """Return the domain and format rules, with a `condition` for those that have few enough choices to inline."""
    inlinable_df = selected_df.filter(F.col("choices") <= MAX_CONDITION_LENGTH).select(
        *_CANDIDATE_KEY, "kind"
    )
    values = F.sort_array(F.collect_list("value"))
    in_clause = F.format_string(
        "IN (%s)", F.array_join(F.transform(values, _quote_sql_string), ", ")
    )
    rlike_clause = F.concat(
        F.lit("RLIKE "),
        _quote_sql_string(F.format_string(r"\A(?:%s)\z", F.array_join(values, "|"))),
    )
    clause = F.when(F.col("kind") == "domain", in_clause).otherwise(rlike_clause)
    condition = F.format_string("nullif(%s, '') %s", "column_name", clause).alias(
        "condition"
    )
    conditions_df = (
        choices_df.join(F.broadcast(inlinable_df), list(_CANDIDATE_KEY))
        .groupBy("column_name", "kind")
        .agg(condition)
    )
    return selected_df.join(F.broadcast(conditions_df), ["column_name", "kind"], "left")


def _count_patterns(values_df: DataFrame) -> DataFrame:
    """Count the rows of each period by regex pattern. Each value yields up to four patterns, from strict to loose."""
    escaped = F.regexp_replace("value", _REGEX_METACHARACTERS, r"\\$0")
    without_letters = F.when(~F.col("value").rlike(r"\p{L}"), escaped)
    patterns = F.array(
        F.regexp_replace(without_letters, r"\d", r"\\d"),
        F.regexp_replace(without_letters, r"\d+", r"\\d+"),
        F.regexp_replace(escaped, r"\w", r"\\w"),
        F.regexp_replace(escaped, r"\w+", r"\\w+"),
    )
    patterns_df = values_df.select(
        "column_name", *_PERIODS, F.posexplode(patterns).alias("looseness", "value")
    ).dropna()
    return materialize(
        patterns_df.groupBy(*_CANDIDATE_KEY, "value").agg(*_period_row_counts())
    )


def _suggest_range_rules(values_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Suggest numeric ranges. Unique columns are skipped because they hold IDs, which grow beyond any fixed range."""
    number = F.col("number")
    rows_below = F.col("below")
    non_unique_df = stats_df.filter(
        F.col("past_values") < MIN_SUPPORT * F.col("past_rows")
    )
    measures_df = values_df.join(F.broadcast(non_unique_df), "column_name", "semi")
    numeric_df = drop_null_rows(
        measures_df.withColumn("number", parse_decimal(F.col("value"))), "number"
    )
    ranked_df = compute_value_ranks(
        numeric_df.filter(F.col("past") > 0),
        ["column_name"],
        "number",
        weight=F.col("past"),
    )
    tail_rows = TAIL_FRACTION * F.col("group_rows")
    trimmed_df = ranked_df.filter(
        (rows_below + F.col("ties") > tail_rows)
        & (rows_below < F.col("group_rows") - tail_rows)
    )
    bounds_df = trimmed_df.groupBy("column_name").agg(
        F.min(number).alias("low"), F.max(number).alias("high")
    )
    in_range_df = numeric_df.join(F.broadcast(bounds_df), "column_name").filter(
        number.between(F.col("low"), F.col("high"))
    )
    counts_df = (
        in_range_df.groupBy(bounds_df.columns)
        .agg(*_period_row_counts())
        .join(F.broadcast(stats_df), "column_name")
    )
    template = "nullif(%1$s, '') IS NULL OR (try_cast(%1$s AS DOUBLE) BETWEEN %2$s AND %3$s) IS TRUE"
    return _build_suggestion(counts_df, "range", template, "low", "high")


def _get_dependency_skip_reason(source: Row, target: Row) -> str | None:
    """Return why a dependency check is not worth a shuffle, based on column statistics, or None if it should run."""
    if 2 * source.past_values > source.past_rows:
        return "the determining column hardly repeats"
    if target.entropy < _MIN_ENTROPY:
        return "the column is nearly constant"
    if target.entropy > source.entropy + 1:
        return "the column varies far more than the determining one"
    return None


def _report_skipped_dependencies(
    spark: SparkSession, skipped_pairs: Sequence[tuple[str, str, str]]
) -> DataFrame:
    schema = "array<struct<depends_on: string, column_name: string, not_tried: string>>"
    entries = F.array([F.struct(*map(F.lit, pair)) for pair in skipped_pairs]).cast(
        schema
    )
    return spark.range(1, numPartitions=1).select(
        F.lit("untried_dependency").alias("kind"), F.inline(entries)
    )


def _suggest_dependency_rules(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count the rows that satisfy the functional dependency of each (source, target) column pair.

    A row satisfies it if its target value is the most frequent one among past rows with the same source value. The
    first past row of each source value matches trivially and is excluded. Values are hashed before the shuffle.
    """
    hash_cols = {
        name: F.when(F.isnotnull(name), F.xxhash64(name))
        for pair in pairs
        for name in pair
    }
    schema = "struct<pair_no: int, source: bigint, target: bigint>"
    pair_structs = [
        F.struct(F.lit(pair_no), *pair).cast(schema)
        for pair_no, pair in enumerate(pairs)
    ]
    exploded_pairs = F.inline(F.array(pair_structs).cast(f"array<{schema}>"))
    # Break ties between equally frequent values with the hash, scaled to weigh less than one row.
    frequency = F.col("past") + F.col("target") / 2.0**65
    per_source_df = (
        df.withColumns(hash_cols)
        .select(*_PERIODS, exploded_pairs)
        .dropna()
        .groupBy("pair_no", "source", "target")
        .agg(*_period_row_counts())
        .groupBy("pair_no", "source")
        .agg(
            F.max("past").alias("usual_past"),
            F.max_by("recent", frequency).alias("usual_recent"),
            *_period_row_counts(),
        )
        .filter(F.col("past") > 0)
    )
    per_pair_df = per_source_df.groupBy("pair_no").agg(
        F.sum(F.col("usual_past") - 1).alias("past"),
        F.sum("usual_recent").alias("recent"),
        F.sum(F.col("past") - 1).alias("past_rows"),
        F.sum("recent").alias("recent_rows"),
    )
    column_names = F.lit([list(pair) for pair in pairs]).cast("array<array<string>>")[
        F.col("pair_no")
    ]
    return per_pair_df.withColumns(
        {
            "kind": F.lit("dependency"),
            "depends_on": column_names[0],
            "column_name": column_names[1],
        }
    )
