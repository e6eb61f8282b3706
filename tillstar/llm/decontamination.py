"""Detect benchmark passages in a corpus, so that test data does not leak into the training set.

The benchmark is compiled into Wu-Manber tables and broadcast, so the corpus is searched in one scan without a shuffle.
The benchmark's size is checked first: a large one is split into shards of bounded size, each requiring its own scan.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import chunked_udf, list_array, struct_array
from tillstar.llm.rows import DOC_KEY_COLUMNS, pack_documents, unpack_documents
from tillstar.llm.words import LETTERS_AND_DIGITS, Words, concat_ranges, sorted_set
from tillstar.llm.wu_manber import WuManber
from tillstar.operators.joins import LookupTable
from tillstar.sources.scratch import materialize

_MATCHES_SCHEMA = "n_words bigint, hit_words array<bigint>, item_ids array<string>"
_ARRAY_FIELDS = ("hit_words", "item_ids")


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of small non-negative integers."""
    base = right.max(initial=0) + 1
    return np.divmod(sorted_set(left * base + right), base)


@dataclass(frozen=True)
class _WindowIndex:
    """Inverted index of the distinct n-grams of one length. N-gram w occurs in `items[bounds[w] : bounds[w + 1]]`."""

    tables: WuManber
    items: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class BenchmarkIndex:
    """Word n-gram index of benchmark items.

    Each n-gram length has its own Wu-Manber tables, so a short item does not reduce the shift distance for the others.
    """

    item_ids: pa.Array
    by_length: list[_WindowIndex]

    @classmethod
    def build(
        cls, item_ids: pa.Array, texts: pa.Array, window: int
    ) -> "BenchmarkIndex":
        """Index every n-gram of `window` words in the items. An item with fewer words is indexed as a single n-gram."""
        words = Words.of(texts, LETTERS_AND_DIGITS)
        word_hashes = words.hashes()
        lengths = np.minimum(words.counts(), window)
        word_ids = (
            words.spelled(np.arange(len(word_hashes)))
            .dictionary_encode()
            .indices.to_numpy()
        )
        by_length = []
        for length in sorted(set(lengths.tolist()) - {0}):
            item_indices = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                words.bounds[item_indices], words.counts()[item_indices] - length + 1
            )
            ngrams = word_ids[starts[:, None] + np.arange(length)]
            _, first_indices, ngram_ids = np.unique(
                ngrams, axis=0, return_index=True, return_inverse=True
            )
            ngram_ids, postings = _distinct_pairs(
                ngram_ids.ravel(), words.text_of(starts)
            )
            tables = WuManber.build(words, word_hashes, starts[first_indices], length)
            by_length.append(
                _WindowIndex(
                    tables,
                    postings,
                    np.searchsorted(ngram_ids, np.arange(len(first_indices) + 1)),
                )
            )
        return cls(item_ids, by_length)

    def occurrences(self, texts: pa.Array) -> pa.Array:
        """Return each text's `n_words`, the positions of its matched words (`hit_words`) and the matched `item_ids`."""
        words = Words.of(texts, LETTERS_AND_DIGITS)
        word_hashes = words.hashes()
        is_hit = np.zeros(len(word_hashes), bool)
        row_item_pairs = [np.empty((2, 0), np.int64)]
        for index in self.by_length:
            starts, ngram_ids = index.tables.search(words, word_hashes)
            is_hit[starts[:, None] + np.arange(index.tables.length)] = True
            rows, ngram_ids = _distinct_pairs(words.text_of(starts), ngram_ids)
            item_counts = index.bounds[ngram_ids + 1] - index.bounds[ngram_ids]
            row_item_pairs.append(
                [
                    np.repeat(rows, item_counts),
                    index.items[concat_ranges(index.bounds[ngram_ids], item_counts)],
                ]
            )
        item_rows, item_indices = _distinct_pairs(*np.hstack(row_item_pairs))
        hit_positions = np.flatnonzero(is_hit)
        hit_rows = words.text_of(hit_positions)
        return struct_array(
            n_words=words.counts(),
            hit_words=list_array(
                hit_rows, hit_positions - words.bounds[hit_rows], len(texts)
            ),
            item_ids=list_array(
                item_rows, self.item_ids.take(item_indices), len(texts)
            ),
        )


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for benchmark n-grams of `window` words. A shorter, non-empty item is a single n-gram.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The tables for a shard take
    about ten times `shard_bytes` of memory.
    """

    window: int = 10
    shard_bytes: int = 8 * 2**20

    def find(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Add `n_words`, `hit_words` and `item_ids` to every row, given a benchmark with `item_id` and `text` columns.

        `hit_words` lists the zero-based positions of the words covered by any matched n-gram. `item_ids` lists the
        items that contain those n-grams, as sorted distinct strings; a null ID becomes the empty string. Null texts
        have no words, duplicate documents are kept, and an empty benchmark matches nothing.
        """
        array_cols = {
            name: F.sort_array(F.array_distinct(F.col("found")[name]))
            for name in _ARRAY_FIELDS
        }
        return unpack_documents(
            self._searched(docs_df, benchmark_df),
            {"n_words": F.col("found.n_words"), **array_cols},
        )

    def keep_clean(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return the rows that contain no benchmark n-gram, unchanged."""
        return unpack_documents(
            self._searched(docs_df, benchmark_df).filter(F.size("found.hit_words") == 0)
        )

    def _searched(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
        items_df = benchmark_df.select(item_id.alias("item_id"), "text").dropna()
        (total_bytes,) = items_df.agg(
            F.sum(F.octet_length("item_id") + F.octet_length("text"))
        ).first()
        num_shards = math.ceil((total_bytes or 1) / self.shard_bytes)

        def search_shard(shard_id: int) -> DataFrame:
            shard = (
                items_df.filter(
                    F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard_id
                )
                .distinct()
                .toArrow()
            )
            index = BenchmarkIndex.build(
                *(column.combine_chunks() for column in shard.columns), self.window
            )
            search_udf = chunked_udf(
                docs_df.sparkSession, index.occurrences, _MATCHES_SCHEMA
            )
            return pack_documents(docs_df).withColumn("found", search_udf("doc.text"))

        if num_shards == 1:
            return search_shard(0)
        shard_dfs = [
            materialize(search_shard(shard_id).select(*DOC_KEY_COLUMNS, "found.*"))
            for shard_id in range(1, num_shards)
        ]
        hits_df = reduce(DataFrame.union, shard_dfs).filter(F.size("hit_words") > 0)
        hits_lookup = LookupTable(
            hits_df.groupBy(DOC_KEY_COLUMNS).agg(
                *(F.flatten(F.collect_set(name)).alias(name) for name in _ARRAY_FIELDS)
            ),
            DOC_KEY_COLUMNS,
        )
        array_cols = [
            F.concat(F.col("found")[name], F.coalesce(name, F.array())).alias(name)
            for name in _ARRAY_FIELDS
        ]
        return hits_lookup.add_to(search_shard(0)).select(
            "doc", F.struct("found.n_words", *array_cols).alias("found")
        )
