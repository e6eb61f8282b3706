"""Turning dialogues of several parties into training examples, one per participant. Built-in functions only.

In each example one participant is the assistant and the others are users with names, so that every turn of a dialogue
is learnt exactly once, in the context in which it was said.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import let, cumulative_sum
from tillstar.operators.joins import LookupTable
from tillstar.operators.ranks import compute_value_ranks

# The ChatML markers around a message.
START, END = "<|im_start|>", "<|im_end|>"

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class PerspectiveRotation:
    """`speaker` names the column that tells who speaks. Turns of the `system` speaker are context for everybody.

    A conversation of more than `max_turns` is cut into consecutive parts of that many turns. Each part begins with
    all earlier system turns and is rendered for every participant of the whole conversation. That loses no turn, and
    an example holds no more than `max_turns` and those system turns, however long a conversation is.
    """

    speaker: str = "role"
    system: str = "system"
    max_turns: int = 512

    def render(self, turns: DataFrame) -> DataFrame:
        """From turns (`conv_id`, `turn`, `text` and the speaker), one row per `conv_id`, `part` and `perspective`.

        `text` is the part as seen by that participant. `messages` has for each turn its `turn` number, `role`,
        `speaker`, the `start` and `end` of its content and end marker in the text (code points from 0, end excluded),
        and whether it is `trained` on. `mask` lists the spans that are: those of the participant's own turns. It is
        empty where the participant is silent in a part.

        Turns are ordered by number, null last, and ties by speaker and a hash of the text. Exact repeats count once.
        A null text is empty, and the turns without `conv_id` are one conversation. A null speaker is the user
        "unknown" and has no perspective; so a conversation in which nobody else but the system speaks gives no row.
        Markers within a text or name are defused with a space, so that nobody can forge a turn.
        """
        speaker = F.col(self.speaker).cast("string").alias("speaker")
        text = F.coalesce("text", F.lit(""))
        place = F.struct(
            F.isnull("turn").alias("last"),
            "turn",
            speaker,
            F.xxhash64(text).alias("tie"),
        )
        placed = turns.select(
            F.struct("conv_id").alias("conversation"),
            place.alias("place"),
            text.alias("content"),
        )

        views = self._views(placed).select(
            "conversation.conv_id", "part", "perspective", "turns"
        )
        example = F.inline(
            F.array(let(F.transform("turns", self._message), _render_messages))
        )
        trained = F.filter("messages", lambda message: message["trained"])
        mask = F.transform(
            trained,
            lambda own: F.struct(own["start"].alias("start"), own["end"].alias("end")),
        )
        return views.select("conv_id", "part", "perspective", example).withColumn(
            "mask", mask
        )

    def _views(self, turns: DataFrame) -> DataFrame:
        """The `turns` of each `part` per `perspective`. Only long conversations are ranked, and without their texts."""
        speaking = F.filter(
            F.array_distinct("turns.speaker"), lambda name: name != self.system
        )
        sizes = (
            turns.groupBy("conversation")
            .count()
            .filter(F.col("count") > self.max_turns)
        )
        long = LookupTable(
            sizes.withColumn("is_long", F.lit(True)),
            ["conversation"],
            row_count="count",
        )
        if long.table.isEmpty():
            whole = _parts(turns.withColumn("part", F.lit(0).cast("bigint")))
            return whole.withColumn("perspective", F.explode(speaking))
        places = long.add_to(turns.drop("content")).filter("is_long").distinct()
        ranks = compute_value_ranks(places, ["conversation"], "place")
        speakers = ranks.select(
            "conversation", F.col("place.speaker").alias("participant")
        ).distinct()
        participants = LookupTable(
            speakers.filter(F.col("participant") != self.system), ["conversation"]
        )
        parts = participants.add_to(
            _parts(self._with_parts(turns, ranks)), spread_by="part", keys_from=ranks
        )
        perspectives = F.when(F.isnull("participant"), speaking).otherwise(
            F.array("participant")
        )
        return parts.withColumn("perspective", F.explode(perspectives))

    def _with_parts(self, turns: DataFrame, ranks: DataFrame) -> DataFrame:
        """The turns with their `part`. A system turn is repeated for every later part of its conversation."""
        own, final = (
            F.floor(rank / self.max_turns)
            for rank in (F.col("below"), F.col("group_rows") - 1)
        )
        last = F.when(F.col("place.speaker") == self.system, final).otherwise(own)
        spans = ranks.select(
            "conversation", "place", own.alias("first_part"), last.alias("last_part")
        )
        later_parts = LookupTable(
            spans.filter(F.col("last_part") > 0), ["conversation", "place"]
        )
        spanned = later_parts.add_to(turns).fillna(0, ["first_part", "last_part"])
        return spanned.withColumn(
            "part", F.explode(F.sequence("first_part", "last_part"))
        )

    def _message(self, turn: Column) -> Column:
        speaker = turn["speaker"]
        role = F.when(speaker == F.col("perspective"), "assistant").when(
            speaker == self.system, "system"
        )
        name = F.regexp_replace(F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)), r"\s", "_")
        title = F.coalesce(
            role, F.concat(F.lit("user name="), _escape_special_tokens(name))
        )
        return F.struct(
            turn["turn"].alias("turn"),
            role.otherwise("user").alias("role"),
            speaker.alias("speaker"),
            F.concat(F.lit(START), title, F.lit("\n")).alias("head"),
            F.concat(_escape_special_tokens(turn["content"]), F.lit(END)).alias("body"),
        )


def _parts(turns: DataFrame) -> DataFrame:
    in_order = F.sort_array(F.collect_set(F.struct("place.*", "content")))
    return turns.groupBy("conversation", "part").agg(in_order.alias("turns"))


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _render_messages(messages: Column) -> Column:
    """The `text` of some messages, each followed by a line end, and the `messages` with their spans in it."""

    def located(message: Column, line_end: Column) -> Column:
        return F.struct(
            *(message[name].alias(name) for name in ("turn", "role", "speaker")),
            (line_end - 1 - F.length(message["body"])).alias("start"),
            (line_end - 1).alias("end"),
            (message["role"] == "assistant").alias("trained"),
        )

    def of_lines(lines: Column) -> Column:
        spans = F.zip_with(
            messages, cumulative_sum(F.transform(lines, F.length)), located
        )
        return F.struct(F.concat_ws("", lines).alias("text"), spans.alias("messages"))

    return let(
        F.transform(
            messages,
            lambda message: F.concat(message["head"], message["body"], F.lit("\n")),
        ),
        of_lines,
    )
