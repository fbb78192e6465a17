"""Sessionize messages, starting a new session after more than `gap` seconds of inactivity.

Messages in the same `gap`-second time slot always share a session. They are therefore
pre-aggregated by slot, which needs no sort and runs before the shuffle, and only the slots are
sorted. Even a hot key has at most 17,568 half-hour slots per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatmart.operators.joins import lookup_join
from chatmart.scratch import checkpoint

DEFAULT_GAP = 1_800


def _with_session_start(slots: DataFrame, key: str, gap: int) -> DataFrame:
    window = Window.partitionBy(key).orderBy("started")
    session_start = F.expr(f"max(IF(started - _before <= {gap}, NULL, started))").over(
        window
    )
    return slots.withColumn("_before", F.lag("ended").over(window)).withColumn(
        "_session", session_start
    )


def aggregate_active_slots(
    messages: DataFrame, *keys: str, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Return each non-empty slot's `messages` count and its `started` and `ended` times in seconds."""
    return (
        messages.selectExpr("*", f"second DIV {gap} AS slot")
        .groupBy(*keys, "slot")
        .agg(
            F.expr("min(second) AS started"),
            F.expr("max(second) AS ended"),
            F.expr("count(*) AS messages"),
        )
    )


def merge_slots_into_sessions(
    slots: DataFrame, key: str, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Merge each key's active slots into sessions."""
    return (
        _with_session_start(slots, key, gap)
        .groupBy(key, F.expr("_session AS started"))
        .agg(F.expr("max(ended) AS ended"), F.expr("sum(messages) AS messages"))
    )


def sessions_with_participants(
    messages: DataFrame, key: str, participant_col: str, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Return each key's sessions with an exact count of distinct non-null participants."""
    activity = checkpoint(
        aggregate_active_slots(messages, key, participant_col, gap=gap)
    )
    slots = activity.groupBy(key, "slot").agg(
        F.expr("min(started) AS started"), F.expr("max(ended) AS ended")
    )
    return (
        lookup_join(
            activity,
            _with_session_start(slots, key, gap).select(key, "slot", "_session"),
            [key, "slot"],
        )
        .groupBy(key, F.expr("_session AS started"))
        .agg(
            F.expr("max(ended) AS ended"),
            F.expr("sum(messages) AS messages"),
            F.expr(f"count(DISTINCT {participant_col}) AS participants"),
        )
    )
