"""Chat formatting with deduplication of cumulative snapshots, using only built-in Spark functions.

A service that logs the full conversation on every request stores each chat many times, each snapshot a
prefix of the next. A rolling hash identifies every prefix of every conversation, and an anti-join drops
conversations whose full hash matches a proper prefix of another. The remaining ones are rendered.

Each input row is a turn with `conv_id`, `turn`, `role` and `text`. `turn` increases within a
conversation; it may start at any value and have gaps. Rows with a null `conv_id` are dropped, and
duplicate rows count once. Null turn numbers sort last, and ties are broken by role, then by text digest.
A null role becomes `unknown` and null text becomes an empty string. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmart.llm.running import with_exclusive_running_totals
from chatmart.operators.joins import lookup_join
from chatmart.operators.numbering import number_rows
from chatmart.scratch import stage

# Maximum number of a conversation's turns collected into one row, regardless of how they are numbered.
TURNS_PER_PART = 4096

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "digest")
_HASH_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `before_role`, role, `before_text`, text, `after_text`. The default is ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one, keeping the lowest id among duplicates.

    Returns `conv_id`, `part`, `n_copies`, `n_turns`, `text` and `trained_spans`. The spans are zero-based,
    half-open code point ranges covering the trained role's texts, including their `after_text`.
    `n_copies` counts identical conversations. A conversation longer than `turns_per_part` turns is split
    into rows with a zero-based `part`, which concatenate to the full text. Empty input returns no rows.
    """
    normalized = _normalize_turns(turns)
    numbered = _number_turns(normalized, turns_per_part)
    # Most turns are in part 0 and need no join match. Stage the rest so the planner knows their size.
    overflow_turns = stage(numbered.filter("part > 0").drop("position"))
    grouped_turns = (
        lookup_join(normalized, overflow_turns, ["conv_id", *_TURN_SORT_COLUMNS])
        .groupBy("conv_id", F.expr("coalesce(part, 0) AS part"))
        .agg(
            F.sort_array(F.collect_set(F.struct(*_TURN_SORT_COLUMNS, "text"))).alias(
                "turns"
            )
        )
    )
    retained_parts = lookup_join(
        numbered.select("conv_id", "part").distinct(),
        _find_maximal_conversations(numbered),
        "conv_id",
        "inner",
    )
    return grouped_turns.join(retained_parts, ["conv_id", "part"]).select(
        "conv_id",
        "part",
        "n_copies",
        F.size("turns").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda turn: F.concat(*_render_turn(turn, template))),
            "",
        ).alias("text"),
        _loss_mask_spans(F.col("turns"), template).alias("trained_spans"),
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    """Drop turns with a null `conv_id`, fill the remaining nulls, and add a text digest."""
    return turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "coalesce(turn, 0) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
        "unhex(sha2(coalesce(text, ''), 256)) AS digest",
    )


def _number_turns(normalized: DataFrame, turns_per_part: int) -> DataFrame:
    """Deduplicate turns, drop their text, and assign a zero-based `position` and `part`.

    The sort is range-partitioned, so a conversation spreads across tasks even if all its turn numbers tie.
    """
    keys = ["conv_id", *_TURN_SORT_COLUMNS]
    ranked = number_rows(normalized.select(*keys).distinct(), keys, "place")
    start_offsets = ranked.groupBy("conv_id").agg(F.expr("min(place) AS opening"))
    positions = lookup_join(ranked, start_offsets, "conv_id").selectExpr(
        *keys, "place - opening AS position"
    )
    return stage(
        positions.withColumn(
            "part", F.expr(f"CAST(position div {turns_per_part} AS INT)")
        )
    )


def _find_maximal_conversations(numbered: DataFrame) -> DataFrame:
    """Return `conv_id` and `n_copies` for each distinct conversation that is not a prefix of a longer one.

    A prefix hash is the sum of its turns' position-dependent hashes, computed in two 64-bit lanes.
    Both sides of the anti-join are aggregated first, so a common opening greeting does not cause skew.
    """
    turn_hashes = {
        lane: F.xxhash64(F.lit(lane), "position", "role", "digest").cast(
            "decimal(20, 0)"
        )
        for lane in _HASH_LANES
    }
    proper_prefixes = with_exclusive_running_totals(
        numbered, turn_hashes, ["conv_id"], ["part"], ["position"]
    )
    conv_hashes = numbered.groupBy("conv_id").agg(
        *(F.sum(expr).alias(lane) for lane, expr in turn_hashes.items())
    )
    return (
        conv_hashes.groupBy(*_HASH_LANES)
        .agg(F.expr("min(conv_id) AS conv_id"), F.expr("count(*) AS n_copies"))
        .join(
            proper_prefixes.select(*_HASH_LANES).distinct(),
            list(_HASH_LANES),
            "left_anti",
        )
        .select("conv_id", "n_copies")
    )


def _render_turn(turn: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Return the rendered header and body of a turn."""
    header = F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.before_text)
    )
    return header, F.concat(turn["text"], F.lit(template.after_text))


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header, body = _render_turn(turn, template)
        start = acc["length"] + F.length(header)
        span = F.struct(start.alias("start"), (start + F.length(body)).alias("stop"))
        spans = F.when(
            turn["role"] == template.trained_role, F.array_append(acc["spans"], span)
        )
        return F.struct(
            span["stop"].alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    initial_state = F.expr(
        "struct(0 AS length, CAST(array() AS ARRAY<STRUCT<start: INT, stop: INT>>) AS spans)"
    )
    return F.aggregate(turns, initial_state, accumulate_spans)["spans"]
