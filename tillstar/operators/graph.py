"""Iterative graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized to scratch storage, so losing an executor only recomputes part of one iteration.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstar.operators.joins import LookupTable
from tillstar.sources.scratch import materialize_with_metrics

# Maximum Arrow batches a task processes at once (500,000 edges by default), regardless of partition size.
_MAX_BUFFERED_BATCHES = 50

# More edges per task means fewer iterations, so small partitions are coalesced up to this size.
_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` of the undirected edges (`a`, `b`) with its `component`, a member node's ID.

    In each iteration, every task computes the components of its local edges, each node takes the candidate leader
    with the smallest hash across all tasks, and the graph is contracted to those leaders. The graph shrinks by at
    least a constant fraction per iteration, even on paths of ascending IDs, so the total cost is a small multiple of
    the first iteration (randomised contraction, Bögeholz et al. 2020).
    """
    levels: list[LookupTable] = []
    edges, edge_count = _simplify_edges(edges)
    while edge_count:
        coalesced = edges.coalesce(math.ceil(edge_count / _EDGES_PER_TASK))
        leaders = LookupTable(
            _assign_component_leaders(coalesced, seed=len(levels)),
            ["node"],
            row_count="degree",
        )
        levels.append(leaders)
        edges, edge_count = _simplify_edges(
            _relabel(_relabel(edges, "a", leaders), "b", leaders)
        )
    if not levels:
        return edges.toDF("node", "component")

    components = levels.pop()
    while levels:
        components = LookupTable(
            _relabel(levels.pop().table, "component", components), ["node"]
        )
    return components.table


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Remove self-loops and duplicates, and return the materialized edges and their count."""
    pairs = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    materialized, (count,) = materialize_with_metrics(pairs.distinct(), F.count("*"))
    return materialized, count


def _assign_component_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` in the edges with its leader (`component`) and `degree`."""

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            a, b, a_hash, b_hash = (
                column.combine_chunks()
                for column in pa.Table.from_batches(chunk).columns
            )
            # Index the nodes in hash order.
            encoded = pa.concat_arrays([a, b]).dictionary_encode()
            hashes = np.empty(len(encoded.dictionary), np.int64)
            hashes[encoded.indices] = np.concatenate([a_hash, b_hash])
            by_hash = np.argsort(hashes)
            nodes = encoded.dictionary.take(by_hash)
            endpoints = np.argsort(by_hash)[encoded.indices].reshape(2, -1)

            # Union-find: link each edge's larger leader to the smaller one and compress paths until convergence.
            leaders = np.arange(len(nodes))
            while (leaders[endpoints[0]] != leaders[endpoints[1]]).any():
                np.minimum.at(
                    leaders,
                    leaders[endpoints].max(axis=0),
                    leaders[endpoints].min(axis=0),
                )
                while (leaders[leaders] != leaders).any():
                    leaders = leaders[leaders]
            columns = [
                nodes,
                nodes.take(leaders),
                hashes[by_hash[leaders]],
                np.bincount(endpoints.ravel()),
            ]
            yield pa.record_batch(columns, names=["node", "leader", "hash", "degree"])

    id_type = dict(edges.dtypes)["a"]
    hashed = edges.select(
        "a", "b", *[F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")]
    )
    candidates = hashed.mapInArrow(
        find_local_leaders,
        f"node {id_type}, leader {id_type}, hash bigint, degree bigint",
    )
    min_by_hash = F.min(F.struct("hash", "leader"))
    return candidates.groupBy("node").agg(
        min_by_hash["leader"].alias("component"), F.sum("degree").alias("degree")
    )


def _relabel(df: DataFrame, column: str, leaders: LookupTable) -> DataFrame:
    """Replace each node in `column` with its leader. Nodes missing from the lookup are left unchanged."""
    joined = leaders.add_to(
        df.select(F.struct("*").alias("row"), F.col(column).alias("node"))
    )
    return joined.select(
        F.col("row").withField(column, F.coalesce("component", "node")).alias("row")
    ).select("row.*")


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each node to its `root` by following (`node`, `target`) pointers, at most one per node.

    The root is the node with no outgoing pointer or, if the path enters a cycle, the smallest node in that cycle.

    Uses pointer jumping: each iteration doubles the distance covered and tracks the smallest node visited. If two
    consecutive path segments have the same minimum, that node was visited twice and must be the minimum of a cycle.
    """
    target, min_node = F.col("target"), F.col("least")
    paths = pointers.select(
        "node",
        "target",
        target.alias("least"),
        F.when(F.lit(False), target).alias("root"),
    )
    while True:
        observation = Observation()
        observed = paths.observe(
            observation, F.count_if(F.isnull("root")).alias("under_way")
        )
        next_hops = LookupTable(
            observed.toDF("target", "next_target", "next_least", "next_root"),
            ["target"],
        )
        paths = next_hops.table.toDF(*paths.columns)
        if not observation.get["under_way"]:
            return paths.select("node", "root")
        terminal_root = F.when(F.col("next_target").isNull(), target)
        cycle_root = F.when(min_node == F.col("next_least"), min_node)
        extended_paths = next_hops.add_to(paths.filter(F.isnull("root"))).select(
            "node",
            F.coalesce("next_target", "target").alias("target"),
            F.least("least", "next_least").alias("least"),
            F.coalesce(terminal_root, "next_root", cycle_root).alias("root"),
        )
        paths = paths.filter(F.col("root").isNotNull()).unionByName(extended_paths)
