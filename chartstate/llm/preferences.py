"""Format conversation pairs for preference training as a prompt and two masked completions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from chartstate.operators.skew import lookup_join
from chartstate.sources.workspace import materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``opening``, role, ``after_role``, text, ``closing``, ``separator``.

    The loss mask covers the text and closing of turns whose role is in ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        footer = lit(self.closing + self.separator)
        texts = transform(
            turns, lambda turn: concat(self._header(turn), turn["text"], footer)
        )
        return array_join(texts, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for ``render(turns)`` as ``start`` and ``end`` character offsets."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["at"] + length(self._header(turn))
            end = start + length(turn["text"]) + len(self.closing)
            span = struct(start.alias("start"), end.alias("end"))
            appended = array_append(acc["spans"], span)
            spans = when(turn["role"].isin(*self.trained_roles), appended).otherwise(
                acc["spans"]
            )
            return struct((end + len(self.separator)).alias("at"), spans.alias("spans"))

        untyped_initial = struct(lit(0), array())
        initial = untyped_initial.cast(
            "struct<at: int, spans: array<struct<start: int, end: int>>>"
        )
        return aggregate(turns, initial, add_turn)["spans"]


def _common_prefix_length(chosen: Column, rejected: Column) -> Column:
    """Return the length of the longest common prefix of two arrays of turns."""
    matches = zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _collect_pair_turns(
    chosen: DataFrame, rejected: DataFrame, turns_per_chunk: int
) -> DataFrame:
    """Collect each side's turns into an array per pair and chunk, with the common prefix length."""
    turn = struct(
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    chunk_index = floor(greatest("turn", lit(0)) / turns_per_chunk).alias("piece")
    turns = chosen.select("pair_id", chunk_index, turn.alias("chosen")).unionByName(
        rejected.select("pair_id", chunk_index, turn.alias("rejected")),
        allowMissingColumns=True,
    )

    def collect_sorted_turns(side: str) -> Column:
        sorted_turns = sort_array(collect_set(side))
        return transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(side)

    return (
        turns.filter(col("pair_id").isNotNull())
        .groupBy("pair_id", "piece")
        .agg(*map(collect_sorted_turns, SIDES))
        .withColumn("shared", _common_prefix_length(*map(col, SIDES)))
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_chunk: int = 1_024,
) -> DataFrame:
    """Render each pair's common prefix as the prompt and the remaining turns as completions.

    Both inputs have the columns ``pair_id``, ``turn``, ``role`` and ``text``. Turns are compared by
    role and text. The result has ``pair_id``, the chunk index ``piece``, the rendered ``prompt``,
    ``chosen`` and ``rejected``, their turn counts, and each completion's loss mask as character
    spans.

    A pair produces one row, chunk 0, unless its turn numbers reach ``turns_per_chunk``. Longer pairs
    are split into chunks so that no task holds an unbounded conversation. Concatenating the chunks
    gives the full texts, provided both sides number their turns the same way.

    Null text becomes an empty string, a null role becomes ``unknown``, and null turn numbers sort
    first. Rows are deduplicated, and distinct turns with the same number are ordered by role and
    text. Rows with a null ``pair_id`` are dropped. Identical sides give empty completions, and a
    missing side gives an empty prompt and an empty completion.
    """
    diverges = col("shared") < greatest(*map(size, SIDES))
    chunks = materialize(
        _collect_pair_turns(chosen, rejected, turns_per_chunk).withColumn(
            "parts", diverges
        )
    )

    # Only later chunks can follow the divergence point, so single-chunk pairs skip a second shuffle.
    later_chunks = chunks.filter(col("piece") > 0)
    divergence_points = (
        chunks.filter("parts").groupBy("pair_id").agg(F.min("piece").alias("fork"))
    )
    adjusted_length = when(col("fork") < col("piece"), 0).otherwise(col("shared"))
    later_chunks = lookup_join(
        later_chunks, divergence_points, ["pair_id"], "left"
    ).withColumn("shared", adjusted_length)

    prefix_length = col("shared")
    turns = {"prompt": F.slice("chosen", 1, prefix_length)}
    turns |= {side: F.slice(side, prefix_length + 1, size(side)) for side in SIDES}
    return (
        chunks.filter(col("piece") == 0)
        .unionByName(later_chunks.drop("fork"))
        .select(
            "pair_id",
            "piece",
            *(template.render(part).alias(name) for name, part in turns.items()),
            *(size(part).alias(f"{name}_turns") for name, part in turns.items()),
            *(template.mask(turns[side]).alias(f"{side}_mask") for side in SIDES),
        )
    )
