"""Format pairs for preference training: a shared prompt, and chosen and rejected completions with loss masks.

Only built-in Spark functions are used, so all processing stays in the JVM.
"""

import functools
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
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

SIDES = ("chosen", "rejected")
MISSING_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as opening, role, separator, text and closing. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        return concat(lit(self.opening), role, lit(self.separator))

    def render(self, turns: Column) -> Column:
        rendered = transform(
            turns,
            lambda turn: concat(self.header(turn.role), turn.text, lit(self.closing)),
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: rendered spans covering the text and closing marker of each ``trained_role`` turn."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc.end + length(self.header(turn.role))
            end = (start + length(turn.text) + len(self.closing)).alias("end")
            with_span = array_append(acc.spans, struct(start.alias("start"), end))
            return struct(
                end,
                when(turn.role == self.trained_role, with_span)
                .otherwise(acc.spans)
                .alias("spans"),
            )

        initial = struct(lit(0), array()).cast(
            "struct<end: int, spans: array<struct<start: int, end: int>>>"
        )
        return aggregate(turns, initial, add_turn, lambda acc: acc.spans)


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Group two tables of turns with :func:`collect_conversations`, then apply :func:`format_pairs`."""
    return format_pairs(
        collect_conversations(chosen=chosen, rejected=rejected), template
    )


def collect_conversations(**tables: DataFrame) -> DataFrame:
    """Return one row per ``conv_id``, with each table's turns as a (role, text) array column named after the table.

    Input tables need ``conv_id``, ``turn``, ``role`` and ``text``. Turns are deduplicated and ordered by ``turn``
    (nulls last), then by role and text. Null text becomes an empty string, a null role becomes ``MISSING_ROLE``, and
    rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty tables produce no rows.

    Turns are shuffled once, by ``conv_id``, so a prompt shared by many conversations causes no skew. Each group
    collects only one conversation's turns, which must fit in a single output row anyway.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").cast("long").alias("number"),
        _build_turn_struct(col("role"), col("text")).alias("said"),
    )
    turn_dfs = (
        table.select("conv_id", turn.alias(name)) for name, table in tables.items()
    )
    turns = functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), turn_dfs
    )
    by_conversation = (
        turns.filter(col("conv_id").isNotNull())
        .repartition("conv_id")
        .groupBy("conv_id")
    )
    return by_conversation.agg(
        *(sort_array(collect_set(name))["said"].alias(name) for name in tables)
    )


def format_pairs(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each row of ``pairs``, which has ``conv_id`` plus ``chosen`` and ``rejected`` arrays of (role, text).

    ``prompt`` is the rendered common prefix: the first ``prompt_turns`` turns, which match in role and text.
    ``chosen`` and ``rejected`` are the rendered completions; appending either to the prompt gives the full
    conversation. Their loss masks are end-exclusive code point spans. A pair is ``trainable`` if both masks are
    non-empty. Identical conversations and pairs with an empty side are kept but are not trainable.

    A null conversation or text is treated as empty, and a null role becomes ``MISSING_ROLE``. Duplicate rows are
    preserved, other columns are ignored, and no shuffle is needed.
    """
    normalized = (
        transform(
            coalesce(side, array()),
            lambda turn: _build_turn_struct(turn.role, turn.text),
        )
        for side in SIDES
    )
    turn_matches = array_append(
        zip_with("chosen", "rejected", lambda left, right: left.eqNullSafe(right)),
        False,
    )
    prompt_turns = (array_position(turn_matches, False) - 1).cast("int")
    prepared = (
        pairs.select("conv_id", *normalized)
        .toDF("conv_id", *SIDES)
        .withColumn("prompt_turns", prompt_turns)
    )
    completions = {
        side: F.slice(side, col("prompt_turns") + 1, size(side)) for side in SIDES
    }
    rendered = prepared.select(
        "conv_id",
        "prompt_turns",
        template.render(F.slice("chosen", 1, col("prompt_turns"))).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in SIDES),
    )
    return rendered.withColumn(
        "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )


def _build_turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit(MISSING_ROLE)).alias("role"),
        coalesce(text, lit("")).alias("text"),
    )
