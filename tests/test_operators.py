"""Tests for the generic operators, checked against plain Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_multiset, day, get_physical_plan, table
from tillstar.operators.calendar import build_calendar_days
from tillstar.operators.cooccurrence import count_item_pairs
from tillstar.operators.cube import cube_with_distinct
from tillstar.operators.graph import connected_components, resolve_roots
from tillstar.operators.joins import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    LookupTable,
)
from tillstar.operators.keyed import (
    first_per_key,
    nulls_last,
    replicate_rows,
    upsert_latest,
)
from tillstar.operators.profile import duplicate_keys, profile_nulls, find_orphan_keys
from tillstar.operators.ranks import exact_median, compute_value_ranks
from tillstar.operators.rules import (
    filter_invalid_rows,
    filter_valid_rows,
    not_null_rules,
)
from tillstar.operators.sampling import stratified_sample
from tillstar.operators.sketches import find_frequent_values


def test_lookup_preserves_rows_and_does_not_match_null_keys(spark, either_join):
    names = {1: "hot", 2: "cold", None: "nobody"}
    keys = [1] * 30 + [2, 3] + [None] * 10
    df = table(spark, [(key,) for key in keys], "id int").repartition(6)
    joined_df = LookupTable(
        table(spark, names.items(), "id int, name string"), ["id"]
    ).add_to(df)
    assert_same_rows(joined_df, [(key, key and names.get(key)) for key in keys])


def test_lookup_broadcasts_only_within_size_threshold(spark, configure):
    configure({BROADCAST_BYTES_SETTING: "10240"})
    df = spark.range(100)
    small_lookup, large_lookup = (
        LookupTable(df.withColumn("text", F.lit("x" * width)), ["id"])
        for width in (10, 1000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(small_lookup.add_to(df))
    assert "ShuffledHashJoin" in get_physical_plan(large_lookup.add_to(df))


@pytest.mark.parametrize("hot_key", [1, None])
def test_lookup_distributes_hot_key_across_partitions(spark, configure, hot_key):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            BROADCAST_BYTES_SETTING: "-1",
            HOT_KEY_ROWS_SETTING: "100",
        }
    )
    join_key = (
        F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id")).alias("id")
    )
    skewed_df = spark.range(20_000, numPartitions=40).select(join_key)
    joined_df = LookupTable(
        spark.range(20_000).withColumn("twice", 2 * F.col("id")), ["id"]
    ).add_to(skewed_df)
    partition_sizes = Counter(
        partition
        for _, partition in joined_df.select("twice", F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 20_000
    assert max(partition_sizes.values()) < 5_000


def test_first_per_key_takes_all_values_from_one_row(spark):
    df = table(
        spark,
        [(1, None, "a"), (1, 2, "c"), (1, 2, "b"), (None, None, "d")],
        "id int, rank int, text string",
    )
    result_df = first_per_key(
        df, ["id"], nulls_last(["rank"]), F.count("*").alias("rows")
    )
    assert_same_rows(result_df, [(1, 2, "b", 3), (None, None, "d", 1)])


def test_upsert_latest_ignores_stale_updates(spark):
    target_df = table(
        spark,
        [(1, 5, "kept"), (2, 5, "old"), (3, 5, "untouched")],
        "id int, version int, text string",
    )
    updates_df = table(
        spark,
        [(1, 4, "stale"), (2, 6, "newer"), (2, 7, "newest"), (4, 1, "added")],
        target_df.schema,
    )
    merged_df = upsert_latest(target_df, updates_df, ["id"], ["version"]).select(
        "id", "text"
    )
    assert_same_rows(
        merged_df, [(1, "kept"), (2, "newest"), (3, "untouched"), (4, "added")]
    )


def test_replicate_rows_across_chunks(spark):
    counts = {"a": 1, "b": 4, None: 9}
    replicated_df = replicate_rows(
        table(spark, counts.items(), "text string, copies bigint"),
        "copies",
        chunk_rows=4,
    )
    assert Counter(text for (text,) in replicated_df.collect()) == counts


def test_calendar_fills_gaps_and_is_empty_when_all_dates_are_null(spark):
    df = table(spark, [(day(62),), (None,), (day(58),)], "day date")
    assert_same_rows(
        build_calendar_days(df, "day"),
        [(day(day_number),) for day_number in range(58, 63)],
    )
    assert build_calendar_days(df.filter("day IS NULL"), "day").isEmpty()


def test_rules_split_rows_and_treat_null_condition_as_valid(spark):
    df = table(
        spark, [("a", 1), ("b", None), ("", -1), (None, 1)], "name string, size int"
    )
    rules = {**not_null_rules(["name"]), "negative": F.col("size") < 0}
    assert_same_rows(filter_valid_rows(df, rules), [("a", 1), ("b", None)])
    assert_same_rows(
        filter_invalid_rows(df, rules),
        [("", -1, "null_name,negative"), (None, 1, "null_name")],
    )


def test_profiling_counts_null_as_duplicate_key_but_not_as_orphan(spark):
    df = table(
        spark,
        [("7", 1), ("7", 1), ("007", None), (None, 2), (None, 3), ("", 4)],
        "id string, size int",
    )
    parent_df = table(spark, [("7",), ("7",), (None,)], "id string")
    assert_same_rows(profile_nulls(df, ["id", "size"]), [(6, 3, 1)])
    assert_same_rows(duplicate_keys(df, ["id"]), [("7", 2), (None, 2)])
    assert_same_rows(find_orphan_keys(df, {"id": parent_df}), [("id", "007", 1)])


def test_ranks_and_medians_for_groups_spanning_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    choices = random.Random(1).choices
    groups = {
        "hot": choices(range(-200, 200), k=600),
        "even": [1, 2, 5, 9],
        "single": [3],
        None: [4, 4, 7],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = table(spark, rows, "name string, value int")
    expected_ranks = [
        (name, value, values.count(value), sorted(values).index(value), len(values))
        for name, values in groups.items()
        for value in set(values)
    ]
    assert_same_rows(compute_value_ranks(df, ["name"], "value"), expected_ranks)
    medians_df = exact_median(df, ["name"], "value").select("name", "median")
    assert_same_rows(
        medians_df,
        [(name, statistics.median(values)) for name, values in groups.items()],
    )


def test_cube_counts_distinct_ids_per_cell(spark):
    choice = random.Random(1).choice
    ids = [None, -(2**31), -65, -1, 0, 63, 64, 2**31 - 1]
    rows = [
        (choice(["a", "b", None]), choice(["x", None]), choice(ids), choice(range(9)))
        for _ in range(60)
    ]
    cells = defaultdict(list)
    for row, grouping_id in product(rows, range(4)):
        cells[
            grouping_id,
            None if grouping_id & 2 else row[0],
            None if grouping_id & 1 else row[1],
        ].append(row)
    expected = [
        (*cell, len({r[2] for r in group} - {None}), sum(r[3] for r in group))
        for cell, group in cells.items()
    ]
    facts_df = table(spark, rows, "first string, second string, id int, units int")
    assert_same_rows(
        cube_with_distinct(facts_df, ["first", "second"], "id", ["units"]), expected
    )


def test_pair_counts_match_brute_force_for_arbitrary_ids(spark, either_join):
    rng = random.Random(1)
    baskets = [
        rng.sample(range(128), rng.choice([1, 1, 2, 5, 128])) for _ in range(40)
    ] + [[-1, 63, 50_000]] * 3
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items * 2
    ]
    result_df = count_item_pairs(
        table(spark, rows, "basket int, item int").repartition(3), ["basket"], "item"
    )
    assert_same_rows(
        result_df,
        [
            (a, b, count, item_counts[a], item_counts[b], len(baskets))
            for (a, b), count in pair_counts.items()
        ],
    )


def test_connected_components_of_chain_star_and_cycle_graphs(
    spark, configure, either_join
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    chain = range(300)
    star = range(1000, 1050)
    cycle = range(2000, 2005)
    edges = [
        *pairwise(chain),
        *product(star[:1], star),
        *pairwise([*cycle, cycle[0]]),
        (1, 0),
        (9999, 9999),
        (5, None),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        table(spark, edges, "a int, b int")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(chain),
        list(star),
        list(cycle),
    ]


def test_resolve_roots_returns_terminal_node_or_smallest_node_in_cycle(
    spark, either_join
):
    rng = random.Random(1)
    parents = {node: rng.randrange(130) for node in range(120)}
    parents |= dict(pairwise([-5, *range(1000, 1100), 1037])) | {2000: 2000, 1999: 2000}

    def find_root(node):
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return min(path[path.index(node) :]) if node in path else node

    result_df = resolve_roots(table(spark, parents.items(), "node int, target int"))
    assert_same_rows(result_df, [(node, find_root(node)) for node in parents])


def test_stratified_sample_draws_per_group_and_depends_only_on_seed_and_data(spark):
    rows = (
        [("many", str(i)) for i in range(200)]
        + [("copies", "x")] * 50
        + [(None, None), (None, "y")]
    )
    source_df = table(spark, rows, "name string, text string")
    sample = stratified_sample(source_df, ["name"], size=3, seed=1).collect()

    group_sizes = Counter(name for name, _ in rows)
    expected_ranks = [
        (name, i + 1, size)
        for name, size in group_sizes.items()
        for i in range(min(size, 3))
    ]
    assert_same_rows([row[:3] for row in sample], expected_ranks)
    assert to_multiset((row.name, row.text) for row in sample) <= to_multiset(rows)
    assert_same_rows(
        stratified_sample(source_df.repartition(7), ["name"], size=3, seed=1), sample
    )
    assert to_multiset(
        stratified_sample(source_df, ["name"], size=3, seed=2)
    ) != to_multiset(sample)


def test_stratified_sample_gives_duplicate_rows_equal_probability(spark):
    texts = ["copy"] * 15 + list("abcde")
    source_df = table(spark, product(range(400), texts), "name int, text string")
    sampled_texts = [
        row.text
        for row in stratified_sample(source_df, ["name"], size=4, seed=1).collect()
    ]
    assert sampled_texts.count("copy") / len(sampled_texts) == pytest.approx(
        0.75, abs=0.04
    )


@pytest.mark.parametrize("tasks", [1, 9])
def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, configure, tasks
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    counts = {"hot": 6_000, "just enough": 200, "too few": 99, "": 3_000, None: 3_000}
    values = [*Counter(counts).elements()]
    values += map(str, range(20_000 - len(values)))
    df = table(spark, [(value,) for value in values], "id string").repartition(tasks)
    estimates = {
        row.key_value: row.row_estimate
        for row in find_frequent_values(df, ["id"], share=0.01).collect()
    }
    assert estimates == pytest.approx({"hot": 6_000, "just enough": 200}, abs=100)
