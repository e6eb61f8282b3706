"""Removing the lines that many different sites share, such as cookie notices and footers. Built-in functions only.

Counting sites rather than occurrences spares what one site repeats on purpose. Only hashes of lines are shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import indices, let
from tillstar.llm.rows import DOC_KEY_COLUMNS, key, pack_documents, unpack_documents
from tillstar.operators.joins import LookupTable
from tillstar.sources.scratch import materialize

_TRIM_CHARACTERS = " \t\r"


@dataclass(frozen=True)
class BoilerplateRemover:
    """A line is boilerplate if it occurs on `min_sites` distinct values of the `site` column; null is one site.

    Lines are compared without outer spaces, tabs and carriage returns, and blank lines are never boilerplate. Each
    line's sites are estimated with a HyperLogLog sketch of `2**sketch_bits` registers, and counted exactly where the
    estimate lies within `doubt` standard errors of the threshold.

    With `keep_first`, the document of the least id that has such a line keeps it, so that an article which many sites
    reprint survives once.
    """

    site: str = "source"
    min_sites: int = 10
    keep_first: bool = False
    sketch_bits: int = 9
    doubt: float = 5.0

    def remove(self, docs: DataFrame) -> DataFrame:
        """Every row with `text` cleaned, the `n_lines` that it had, and the `n_removed` of those.

        The other lines keep their order and bytes. A text of nothing but boilerplate becomes empty, and a null text
        stays null and has no lines. Repeated rows stay, are cleaned alike and add no site.
        """
        counts = {
            "n_lines": F.array_size(_split_lines("doc.text")),
            "n_removed": F.array_size("removed"),
        }
        results = {
            name: F.coalesce(count, F.lit(0)).cast("bigint")
            for name, count in counts.items()
        }
        return unpack_documents(
            self._marked(docs), {"text": _cleaned_text(), **results}
        )

    def keep_content(self, docs: DataFrame) -> DataFrame:
        """The rows with `text` cleaned and no column added, without those that removal leaves blank."""
        cleaned = self._marked(docs).withColumn("text", _cleaned_text())
        return unpack_documents(
            cleaned.filter(F.isnull("removed") | F.col("text").rlike(r"\S")),
            {"text": F.col("text")},
        )

    def widespread(self, lines: DataFrame) -> DataFrame:
        """Of occurrences (`line`, `site`, `doc_id`), each `line` on enough sites, its `first_id` and `occurrences`.

        Every task sketches the sites of the lines that it reads, and the aggregation merges those sketches. So a line
        costs one small row per task, on however many sites and pages it is.
        """
        estimate = F.hll_sketch_estimate(
            F.hll_sketch_agg("site", self.sketch_bits)
        ).alias("estimate")
        first_id = F.min("doc_id").alias("first_id")
        occurrences = F.count("*").alias("occurrences")
        spread = lines.groupBy("line").agg(estimate, first_id, occurrences)
        margin = math.ceil(
            self.min_sites * self.doubt * 1.04 / math.sqrt(2**self.sketch_bits)
        )
        in_reach = (F.col("estimate") >= self.min_sites - margin) & (
            F.col("occurrences") >= self.min_sites
        )
        contenders = materialize(spread.filter(in_reach))

        is_certain = F.col("estimate") > self.min_sites + margin
        doubtful = LookupTable(
            contenders.filter(~is_certain).withColumn("rows", F.col("occurrences")),
            ["line"],
            "rows",
        )
        sightings = doubtful.add_to(lines.select("line", "site")).dropna(
            subset="estimate"
        )
        counted = sightings.groupBy(contenders.columns).agg(
            F.count_distinct("site").alias("sites")
        )
        confirmed = counted.filter(F.col("sites") >= self.min_sites).drop("sites")
        return contenders.filter(is_certain).union(confirmed).drop("estimate")

    def _marked(self, docs: DataFrame) -> DataFrame:
        """The packed documents with the numbers of their `removed` lines, or null if there are none."""
        numbered = docs.select(
            *key(),
            "doc_id",
            F.xxhash64(self.site).alias("site"),
            _split_lines("text").alias("lines")
        )
        exploded = numbered.select(
            *DOC_KEY_COLUMNS,
            "doc_id",
            "site",
            F.posexplode_outer("lines").alias("number", "line")
        )
        content = F.btrim("line", F.lit(_TRIM_CHARACTERS))
        lines = materialize(
            exploded.filter(content != "").withColumn("line", F.xxhash64(content))
        )

        shared = self.widespread(lines).withColumn("is_shared", F.lit(True))
        doomed = (
            LookupTable(shared, ["line"], row_count="occurrences")
            .add_to(lines)
            .filter("is_shared")
        )
        if self.keep_first:
            doomed = doomed.filter(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        return LookupTable(
            doomed.groupBy(DOC_KEY_COLUMNS).agg(
                F.collect_set("number").alias("removed")
            ),
            DOC_KEY_COLUMNS,
        ).add_to(pack_documents(docs))


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def _cleaned_text() -> Column:
    def remaining(lines: Column) -> Column:
        return F.transform(
            F.array_except(indices(F.size(lines)), "removed"),
            lambda number: lines[number],
        )

    rejoined = F.array_join(let(_split_lines("doc.text"), remaining), "\n")
    return F.when(F.isnull("removed"), F.col("doc.text")).otherwise(rejoined)
