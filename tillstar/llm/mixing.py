"""Mix sources to target weights with a low-discrepancy schedule, using only built-in Spark functions.

The mix is a sequence of slots, each holding one block of tokens. Slot i is assigned to the source whose interval of
the normalized cumulative targets contains the fractional part of i times the golden ratio. These points cover every
interval evenly, so the source proportions hold both overall and in any run of consecutive slots, such as a training
batch. Each source's documents are shuffled, concatenated and split into blocks; its n-th slot takes its n-th block.

The sequence continues until every source reaches its target, where its last block is truncated. Further slots of a
source that has reached its target stay empty, so slot numbers have gaps towards the end, which is where most sources
much smaller than one block are scheduled.

Slots and documents are ranked by range partition, so no source is processed by a single task. Tokens are
whitespace-delimited words.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import let
from tillstar.llm.rows import DOC_KEY_COLUMNS, key, pack_documents, unpack_documents
from tillstar.operators.joins import LookupTable
from tillstar.operators.ranks import compute_value_ranks
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import materialize, materialize_with_metrics

# Stored as a decimal so that slot positions stay exact over trillions of slots.
GOLDEN_RATIO_CONJUGATE = Decimal("0.618033988749894848")

# Maps a source's name and zero-based index (sources sorted by code point, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> WeightFunction:
    """Look up weights by source name. Unlisted sources, including null, default to `others`."""

    def get_weight(source: Column, _index: Column) -> Column:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([float(value) for value in weights.values()])
        )
        return F.coalesce(F.try_element_at(weight_map, source), F.lit(others))

    return get_weight


def repeating_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign `weights` to the sorted sources in round-robin order."""
    return lambda _source, index: F.lit([float(value) for value in weights])[
        (index % len(weights)).cast("int")
    ]


@dataclass(frozen=True)
class MixPlan:
    """The token targets and slot schedule of a mix.

    `schedule` has one row per document segment in a slot: `slot`, `source`, `doc_id`, `epoch` (zero-based), the
    segment's offset in the document (`first_token`) and its length (`tokens`). `row` distinguishes duplicate documents.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return token usage per input row.

        The columns are `doc_id`, `size`, the source's `source_size` and `target`, the tokens `taken`, and `source`.
        """
        tokens_taken = self.schedule.groupBy("row").agg(F.sum("tokens").alias("taken"))
        doc_usage = self.sizes.join(tokens_taken, "row", "left").fillna(0, "taken")
        target_lookup = LookupTable(
            self.targets.select("stream", "source_size", "target", "count"),
            ["stream"],
            row_count="count",
        )
        return target_lookup.add_to(doc_usage).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one copy of each document per `epoch` that uses it.

        `docs` must be the documents that the mix was planned for. `slot` is the first slot of a copy and gives the
        training order; `taken` is its token count. If a source's last block ends mid-document, that text is truncated.
        """
        join_keys = [*DOC_KEY_COLUMNS, "stream"]
        segments_by_copy = self.schedule.groupBy(*join_keys, "row", "size", "epoch")
        copies = segments_by_copy.agg(
            F.min("slot").alias("slot"), F.sum("tokens").alias("taken")
        )
        unique_docs = (
            pack_documents(docs)
            .withColumn("stream", _stream_key(F.col("doc.source")))
            .dropDuplicates(join_keys)
        )
        text, taken = F.col("doc.text"), F.col("taken")
        truncated_text = F.concat_ws(
            "",
            F.slice(
                F.regexp_extract_all(text, F.lit(r"\G\s*\S+"), 0), 1, taken.cast("int")
            ),
        )
        output_columns = {name: F.col(name) for name in ("epoch", "slot", "taken")}
        output_columns["text"] = F.when(
            taken < F.col("size"), truncated_text
        ).otherwise(text)
        return unpack_documents(unique_docs.join(copies, join_keys), output_columns)


@dataclass(frozen=True)
class Mixer:
    """Allocates `budget` times the corpus token count across sources in proportion to their weights.

    Each source is capped at `max_epochs` passes, and any shortfall is redistributed among the other sources. Blocks
    hold `block_tokens` tokens, or fewer if the mix would otherwise have fewer than `min_slots` slots. Every source,
    however small, gets exactly its target, rounded to whole tokens.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: int = 2
    block_tokens: int = 1024
    min_slots: int = 2**15
    seed: int = 0

    def plan(self, docs: DataFrame) -> MixPlan:
        """Build a deterministic mix plan for the documents (`doc_id`, `text`, `source`).

        Null texts have no tokens and are never scheduled. A null source is treated as its own source, duplicate rows
        count as separate documents, and sources with a null or non-positive weight contribute nothing. The schedule is
        empty if there are no tokens.
        """
        token_count = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast(
            "bigint"
        )
        row_id = F.monotonically_increasing_id().alias("row")
        stream = _stream_key(F.col("source")).alias("stream")
        sizes = materialize(
            docs.select(
                row_id, *key(), "doc_id", "source", stream, token_count.alias("size")
            )
        )
        targets = self._targets(sizes)
        num_streams, total_tokens = targets.agg(
            F.count("*"), F.coalesce(F.sum("whole_target"), F.lit(0))
        ).first()
        block_size = max(1, min(self.block_tokens, total_tokens // self.min_slots))
        segments = _rank_slots(targets, num_streams, total_tokens, block_size).join(
            self._blocks(sizes, block_size), ["stream", "block"]
        )
        remaining_tokens = F.col("whole_target") - F.col("position")
        schedule = segments.filter(remaining_tokens > 0).withColumn(
            "tokens", F.least("tokens", remaining_tokens)
        )
        return MixPlan(sizes, targets, schedule.drop("whole_target", "position"))

    def _targets(self, sizes: DataFrame) -> DataFrame:
        """Compute each source's `target` by water-filling: raise tokens per unit weight until no new source is capped."""
        totals = sizes.groupBy("stream", "source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("count")
        )
        ranked = compute_value_ranks(
            totals.select(F.struct("*").alias("totals"), F.lit(True).alias("all")),
            ["all"],
            "totals",
        )
        weight = F.greatest(
            self.weights(F.col("totals.source"), F.col("below")).cast("double"),
            F.lit(0.0),
        )
        sources, (corpus_tokens,) = materialize_with_metrics(
            ranked.select("totals.*", weight.alias("weight")),
            F.coalesce(F.sum("source_size"), F.lit(0)),
        )
        token_cap = self.max_epochs * F.col("source_size")
        tokens_per_weight = 0.0
        prev_num_capped = None
        while True:
            is_capped = token_cap <= tokens_per_weight * F.col("weight")
            num_capped, capped_tokens, uncapped_weight = sources.agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, token_cap)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            if num_capped == prev_num_capped or not uncapped_weight:
                break
            tokens_per_weight = max(
                tokens_per_weight,
                (self.budget * corpus_tokens - (capped_tokens or 0)) / uncapped_weight,
            )
            prev_num_capped = num_capped
        target = F.least(token_cap.cast("double"), tokens_per_weight * F.col("weight"))
        return sources.withColumns(
            {"target": target, "whole_target": F.round(target).cast("bigint")}
        )

    def _blocks(self, sizes: DataFrame, block_size: int) -> DataFrame:
        """Split each source's shuffled documents into segments at block boundaries, for every epoch."""
        shuffle_key = F.xxhash64(F.lit(self.seed), *DOC_KEY_COLUMNS).alias("lot")
        shuffled = sizes.filter(F.col("size") > 0).withColumn(
            "doc", F.struct(shuffle_key, *DOC_KEY_COLUMNS, "row", "doc_id", "source")
        )
        doc_offsets = compute_value_ranks(
            shuffled, ["stream"], "doc", weight=F.col("size")
        ).withColumnRenamed("ties", "size")
        doc_start = F.col("epoch") * F.col("group_rows") + F.col("below")
        doc_end = doc_start + F.col("size")
        doc_epochs = doc_offsets.withColumn(
            "epoch", F.explode(F.lit(list(range(self.max_epochs))))
        )
        segments = doc_epochs.withColumn(
            "block",
            F.explode(
                F.sequence(
                    _integer_divide(doc_start, block_size),
                    _integer_divide(doc_end - 1, block_size),
                )
            ),
        )
        start = F.greatest(doc_start, F.col("block") * block_size)
        end = F.least(doc_end, (F.col("block") + 1) * block_size)
        segment_columns = [
            (start - doc_start).alias("first_token"),
            (end - start).alias("tokens"),
            start.alias("position"),
        ]
        return segments.select(
            "stream", "block", "doc.*", "size", "epoch", *segment_columns
        ).drop("lot")


def _rank_slots(
    targets: DataFrame, num_streams: int, total_tokens: int, block_size: int
) -> DataFrame:
    """Assign enough slots to cover every `whole_target`. A `slot`'s rank in its `stream` is the `block` it takes."""
    spark = targets.sparkSession
    num_slots = math.ceil(total_tokens / block_size)
    positive_targets = targets.filter(F.col("whole_target") > 0).select(
        F.lit(True).alias("all"), "stream", "whole_target"
    )
    cumulative = compute_value_ranks(
        positive_targets, ["all"], "stream", weight=F.col("whole_target")
    )
    low = F.col("below")
    high = F.col("below") + F.col("ties") - 1

    # Run the range join of points to intervals as an equi-join on bins, with enough bins that a large source
    # does not cause skew.
    bin_width = max(
        1, total_tokens // (num_streams + 16 * get_shuffle_partitions(spark))
    )
    bin_lookup = LookupTable(
        cumulative.withColumn(
            "cell",
            F.explode(
                F.sequence(
                    _integer_divide(low, bin_width), _integer_divide(high, bin_width)
                )
            ),
        ),
        ["cell"],
    )
    slots = spark.range(num_slots, numPartitions=get_shuffle_partitions(spark)).toDF(
        "slot"
    )
    points = slots.withColumn("point", _slot_position(F.col("slot"), total_tokens))
    assigned = bin_lookup.add_to(
        points.withColumn("cell", _integer_divide(F.col("point"), bin_width)),
        F.col("point").between(low, high),
    )

    intervals = bin_lookup.table.filter(
        F.col("cell") == _integer_divide(low, bin_width)
    )
    slot_counts = intervals.join(
        assigned.groupBy("stream").count(), "stream", "left"
    ).fillna(0, "count")
    shortfalls = slot_counts.withColumn(
        "missing",
        _integer_divide(F.col("ties") + block_size - 1, block_size) - F.col("count"),
    ).filter("missing > 0")
    extra_slots = shortfalls.withColumn(
        "slot",
        F.explode(
            _find_slots_in_range(num_slots, low, high, F.col("missing"), total_tokens)
        ),
    )

    columns = ["stream", F.col("ties").alias("whole_target"), "slot"]
    ranks = compute_value_ranks(
        assigned.select(columns).union(extra_slots.select(columns)),
        ["stream", "whole_target"],
        "slot",
    )
    return ranks.select("slot", "stream", "whole_target", F.col("below").alias("block"))


def _slot_position(slot: Column, total_tokens: int) -> Column:
    """Map a slot to its position within the cumulative targets."""
    fraction = (_to_decimal(slot) * F.lit(GOLDEN_RATIO_CONJUGATE) % 1).cast(
        "decimal(18,18)"
    )
    return F.floor(fraction * _to_decimal(F.lit(total_tokens))).cast("bigint")


def _find_slots_in_range(
    start: int, low: Column, high: Column, min_count: Column, total_tokens: int
) -> Column:
    """Return the next slots from `start` with positions in [`low`, `high`]: at least `min_count`, in any order.

    Scanning for a narrow interval could take as many slots as the mix has tokens, so the slots are computed directly.
    If p / q is a convergent of the golden ratio conjugate, each of the next q slots advances the position by p steps of
    1 / q, with a total error below one step. The inverse of p modulo q therefore maps a step back to its slot.
    """
    numerator, denominator = GOLDEN_RATIO_CONJUGATE.as_integer_ratio()
    origin = start * numerator % denominator
    field_names = ("steps", "inverse", "first_step")
    grids = [
        (q, pow(p, -1, q), origin * q // denominator)
        for p, q in _convergents(numerator, denominator)
    ]
    grid_array = F.array(
        *(
            F.struct(
                *(
                    F.lit(n).cast("bigint").alias(name)
                    for n, name in zip(g, field_names)
                )
            )
            for g in grids
        )
    )

    def has_enough_resolution(grid: Column) -> Column:
        # Approximation error and rounding of the first step can push three boundary steps outside the interval.
        return _to_decimal(grid["steps"]) * _to_decimal(high - low + 1) >= _to_decimal(
            min_count + 3
        ) * _to_decimal(F.lit(total_tokens))

    def find_grid_slots(grid: Column) -> Column:
        def step_to_slot(step: Column) -> Column:
            offset = _to_decimal(step - grid["first_step"]) * _to_decimal(
                grid["inverse"]
            )
            return start + F.pmod(offset, _to_decimal(grid["steps"])).cast("bigint")

        low_step, high_step = (
            _integer_divide(
                _to_decimal(bound) * _to_decimal(grid["steps"]), total_tokens
            )
            for bound in (low, high + 1)
        )
        candidates = F.array_distinct(
            F.transform(F.sequence(low_step - 1, high_step + 1), step_to_slot)
        )
        return F.filter(
            candidates,
            lambda slot: _slot_position(slot, total_tokens).between(low, high),
        )

    return let(F.filter(grid_array, has_enough_resolution)[0], find_grid_slots)


def _convergents(numerator: int, denominator: int) -> Iterator[tuple[int, int]]:
    """Yield the continued fraction convergents p / q of the given fraction, each within 1 / q**2 of it."""
    (p_prev, q_prev), (p, q) = (0, 1), (1, 0)
    while denominator:
        quotient, remainder = divmod(numerator, denominator)
        (p_prev, q_prev), (p, q) = (p, q), (
            quotient * p + p_prev,
            quotient * q + q_prev,
        )
        numerator, denominator = denominator, remainder
        yield p, q


def _stream_key(source: Column) -> Column:
    """Return a non-null key for a source that preserves the source sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _to_decimal(value: Column) -> Column:
    """Cast an integer to a decimal so that the product of two values neither overflows nor is rounded."""
    return value.cast("decimal(18,0)")


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor).cast("bigint"))
