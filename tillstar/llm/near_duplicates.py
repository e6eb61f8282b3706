"""Cluster near-duplicate documents using bottom-k sketches.

1. Sketch every text and keep one representative of documents with identical shingle sets.
2. Build an inverted index of sketch values to get their frequencies, then apply prefix filtering. Matching sketches
   share many values, including some of their rarest, so only those stay indexed. Common phrases therefore generate no
   candidates.
3. Group documents by posting list leader (the `team` column) and split large groups into blocks. Posting lists are
   aggregated by group, and each document is compared with the groups it overlaps. Posting lists are never expanded into
   document pairs.
4. For each pair of blocks, a task estimates candidate similarity on union sketches, verifies it on the full sets, and
   returns only enough edges to preserve connectivity. The clusters are the connected components of those edges.

The blocks of a large group are first compared in a ring, at linear cost, and the resulting large components are not
compared internally again. Only documents that resemble a large cluster without being connected to it are therefore
compared with all of its blocks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.batches import chunked_udf
from tillstar.llm.bottom_k import SKETCH_SCHEMA, BottomKSimilarity
from tillstar.llm.rows import DOC_KEY_COLUMNS, key, pack_documents, unpack_documents
from tillstar.operators.graph import connected_components
from tillstar.operators.joins import LookupTable
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import materialize

# Each prefix is long enough to share this many values with every true match. Chance overlaps share fewer.
_MIN_PREFIX_MATCHES = 4

# For groups of up to this many blocks, comparing all pairs costs little more than the ring pass.
_SMALL_GROUP_BLOCKS = 4


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds clusters of documents that match according to `similarity`.

    `block_documents` and `block_shingles` are approximate limits on block size. They bound task memory and do not
    affect the results.
    """

    similarity: BottomKSimilarity = BottomKSimilarity()
    block_documents: int = 96
    block_shingles: int = 250_000

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

        `component_id` is the smallest id in the row's cluster, and `kept` is true if that is the row's own id. Null
        texts and texts without words match nothing. Rows with duplicate ids are evaluated on their own texts, and each
        gets a result. Null ids are clustered normally, but `component_id` is null only if all ids in the cluster are.
        """
        component_id = F.coalesce("keeper.doc_id", "doc_id")
        output_columns = [
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        ]
        return self._grouped(docs).select("doc_id", "n_shingles", *output_columns)

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one unchanged row per cluster: the row with the smallest id, once even if it is repeated."""
        is_canonical = F.struct(*DOC_KEY_COLUMNS) == F.struct(
            *(F.col("keeper")[name].alias(name) for name in DOC_KEY_COLUMNS)
        )
        members = (
            self._grouped(docs)
            .dropna(subset="keeper")
            .groupBy(*DOC_KEY_COLUMNS, is_canonical.alias("stays"))
            .count()
        )
        duplicate_lookup = LookupTable(
            members.filter(~F.col("stays") | (F.col("count") > 1)),
            DOC_KEY_COLUMNS,
            row_count="count",
        )
        flagged = duplicate_lookup.add_to(pack_documents(docs))
        deduplicated = flagged.filter(F.isnull("stays"))
        if not duplicate_lookup.table.filter("stays").isEmpty():
            deduplicated = deduplicated.union(
                flagged.filter("stays").dropDuplicates(DOC_KEY_COLUMNS)
            )
        return unpack_documents(deduplicated)

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's `DOC_KEY_COLUMNS`, `doc_id`, `n_shingles` and `keeper`.

        `keeper` holds the id and key of the cluster's canonical document, and is null for singletons.
        """
        sketch = chunked_udf(
            docs.sparkSession, self.similarity.sketches, SKETCH_SCHEMA
        )("text").alias("set")
        node_id = F.monotonically_increasing_id().alias("node")
        sketched = materialize(
            docs.select(*key(), "doc_id", sketch).select(
                node_id, *DOC_KEY_COLUMNS, "doc_id", "set.*"
            )
        )

        by_digest = sketched.filter(F.col("n_shingles") > 0).groupBy("digest")
        duplicate_sets = by_digest.agg(
            F.min("node").alias("original"), F.count("*").alias("rows")
        ).filter(F.col("rows") > 1)
        annotated = LookupTable(duplicate_sets, ["digest"], row_count="rows").add_to(
            sketched
        )
        representative = F.coalesce("original", "node")
        components = connected_components(
            self._links(
                docs,
                _build_prefix_probes(annotated.filter(representative == F.col("node"))),
            )
        )

        nodes = annotated.select(
            representative.alias("node"), *DOC_KEY_COLUMNS, "doc_id", "n_shingles"
        )
        labelled = (
            LookupTable(components, ["node"])
            .add_to(nodes)
            .withColumn("component", F.coalesce("component", "node"))
        )
        canonical_doc = F.min(
            F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", *DOC_KEY_COLUMNS)
        )
        clusters = labelled.groupBy("component").agg(
            canonical_doc.alias("keeper"), F.count("*").alias("rows")
        )
        return LookupTable(
            clusters.filter(F.col("rows") > 1), ["component"], row_count="rows"
        ).add_to(labelled)

    def _links(self, docs: DataFrame, probes: DataFrame) -> DataFrame:
        """Return edges that have the same connected components as the full similarity graph."""
        members = self._in_blocks(probes.withColumn("is_linked", F.lit(False)))
        large_group_members = members.filter(F.col("team.blocks") > _SMALL_GROUP_BLOCKS)
        if large_group_members.isEmpty():
            return self._compare(docs, _assign_candidate_comparisons(members))

        ring_components = connected_components(
            self._compare(docs, _assign_ring_comparisons(large_group_members))
        )
        large_components = (
            ring_components.groupBy("component")
            .count()
            .filter(F.col("count") > self.block_documents)
        )
        component_lookup = LookupTable(
            large_components.withColumn("is_linked", F.lit(True)),
            ["component"],
            row_count="count",
        )
        regrouped = LookupTable(
            component_lookup.add_to(ring_components).filter("is_linked"), ["node"]
        ).add_to(probes)
        regrouped = regrouped.withColumn(
            "leader", F.coalesce("component", "leader")
        ).fillna(False, "is_linked")
        return self._compare(
            docs, _assign_candidate_comparisons(self._in_blocks(regrouped))
        ).union(ring_components)

    def _in_blocks(self, probes: DataFrame) -> DataFrame:
        """Add each probe's group (`team`), its `block` in that group, and the group's most typical member (`hub`)."""
        required_blocks = F.greatest(
            F.count("*") / self.block_documents,
            F.sum("n_shingles") / self.block_shingles,
        )
        groups = probes.groupBy("leader", "is_linked").agg(
            F.least(F.ceil(required_blocks), F.count("*")).alias("blocks"),
            F.max(F.struct("typicality", "node"))["node"].alias("hub"),
            F.count("*").alias("rows"),
        )
        multi_block_lookup = LookupTable(
            groups.filter(F.col("blocks") > 1),
            ["leader", "is_linked"],
            row_count="rows",
        )
        block_columns = {
            "team": F.struct("leader", "is_linked", "blocks"),
            "block": F.pmod(F.xxhash64("node"), "blocks"),
        }
        return (
            multi_block_lookup.add_to(probes)
            .fillna(1, "blocks")
            .withColumns(block_columns)
        )

    def _compare(self, docs: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return the edges within each comparison batch (`meeting`), fetching texts only for assigned documents."""
        assignments = materialize(assignments)
        candidate_lookup = LookupTable(
            assignments.select(
                *DOC_KEY_COLUMNS, F.lit(True).alias("is_seated")
            ).distinct(),
            DOC_KEY_COLUMNS,
        )
        texts = (
            candidate_lookup.add_to(docs.select(*key(), "text"))
            .filter("is_seated")
            .dropDuplicates(DOC_KEY_COLUMNS)
        )
        candidates = assignments.join(texts, DOC_KEY_COLUMNS).select(
            "meeting", "node", "text"
        )
        # Comparison is CPU-heavy per byte, so repartition explicitly to stop small partitions from being coalesced.
        batches = candidates.repartition(
            get_shuffle_partitions(docs.sparkSession), "meeting"
        ).groupBy("meeting")
        find_edges = self.similarity.links
        return batches.applyInArrow(
            lambda batch: find_edges(batch), "a bigint, b bigint"
        )


def _build_prefix_probes(sketches: DataFrame) -> DataFrame:
    """Return the sets that may have a match, with their rarest shared `values` and most common posting list `leader`.

    All sets use the same ordering of values, by frequency. A set shares `needed` values with each of its matches, so
    after dropping its `needed - _MIN_PREFIX_MATCHES` most frequent values it still contains the `_MIN_PREFIX_MATCHES`
    rarest shared ones, as does the matching set.
    """
    postings = sketches.select("node", "needed", F.explode("sketch").alias("value"))
    value_stats = postings.groupBy("value").agg(
        F.count("*").alias("rows"), F.min("node").alias("leader")
    )
    shared_values = value_stats.filter(F.col("rows") > 1).withColumn(
        "frequency", F.col("rows")
    )
    shared_postings = (
        LookupTable(shared_values, ["value"], row_count="rows", grows=True)
        .add_to(postings)
        .dropna(subset="frequency")
    )

    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("frequency"), "value")
    )
    prefix_postings = shared_postings.withColumn("commonness", frequency_rank).filter(
        F.col("commonness") > F.col("needed") - _MIN_PREFIX_MATCHES
    )
    probes = prefix_postings.groupBy(
        "node", F.least("needed", F.lit(_MIN_PREFIX_MATCHES)).alias("evidence")
    ).agg(
        F.collect_list("value").alias("values"),
        F.mode("leader", deterministic=True).alias("leader"),
        F.sum("frequency").alias("typicality"),
    )
    candidates = probes.filter(F.size("values") >= F.col("evidence"))
    return materialize(
        candidates.join(sketches.select("node", *DOC_KEY_COLUMNS, "n_shingles"), "node")
    )


def _assign_ring_comparisons(members: DataFrame) -> DataFrame:
    """Assign members to batches that compare each block with the next block in its group and with the group's hub."""
    block = F.col("block")
    num_blocks = F.col("blocks")
    adjacent_batches = F.array(block, (block + 1) % num_blocks)
    batch_numbers = F.when(
        F.col("node") == F.col("hub"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(adjacent_batches)
    assignments = members.withColumn("number", F.explode(batch_numbers))
    return assignments.select(
        *DOC_KEY_COLUMNS, "node", F.xxhash64("leader", "number").alias("meeting")
    )


def _assign_candidate_comparisons(members: DataFrame) -> DataFrame:
    """Assign each member to batches pairing its block with every block of the groups it shares enough values with."""
    postings = members.select(
        "node", "team", "evidence", F.explode("values").alias("value")
    )
    group_index = LookupTable(
        postings.groupBy("value", F.col("team").alias("host")).count(),
        ["value"],
        grows=True,
    )
    needs_comparison = (F.col("host") != F.col("team")) | (
        (F.col("count") > 1) & ~F.col("team.is_linked")
    )
    overlaps = (
        group_index.add_to(postings)
        .filter(needs_comparison)
        .groupBy("node", "evidence", "host")
        .count()
    )
    candidates = overlaps.filter(F.col("count") >= F.col("evidence")).join(
        members.drop("evidence"), "node"
    )

    assignments = candidates.withColumn(
        "host_block", F.explode(F.sequence(F.lit(0), F.col("host.blocks") - 1))
    )
    block_hashes = F.xxhash64("team", "block"), F.xxhash64("host", "host_block")
    return assignments.select(
        *DOC_KEY_COLUMNS,
        "node",
        F.xxhash64(F.least(*block_hashes), F.greatest(*block_hashes)).alias("meeting"),
    )
