"""Filter, validate and partition messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmart.functions.epochs import Epoch, epoch_month, in_window, is_valid_epoch
from chatmart.functions.text import is_storable
from chatmart.operators.joins import lookup_join
from chatmart.schemas import ARRIVAL_ORDER, MESSAGE_KEY, UNKNOWN


def filter_authored(messages: DataFrame) -> DataFrame:
    """Return the messages that have an author."""
    return messages.filter("member_id != ''")


def filter_history_window(
    messages: DataFrame, oldest: Epoch, latest: Epoch, channel_id: str | None = None
) -> DataFrame:
    """Filter messages to a time range and, optionally, a single channel."""
    if channel_id is not None:
        messages = messages.filter(F.col("channel_id") == channel_id)
    return messages.filter(in_window(oldest, latest))


def search_messages(
    messages: DataFrame, channels: DataFrame, channel_name: str, term: str
) -> DataFrame:
    """Return messages containing `term` (case-insensitive) in channels named `channel_name`."""
    channel_ids = channels.filter(F.col("name") == channel_name).select("channel_id")
    # Unlike the join, the id range is pushed down to the scan, which can then skip other channels' text.
    min_id, max_id = channel_ids.agg(F.min("channel_id"), F.max("channel_id")).first()
    matches = messages.filter(
        F.col("channel_id").between(min_id, max_id)
        & F.contains(F.lower("text"), F.lower(F.lit(term)))
    )
    return matches.join(channel_ids, "channel_id", "left_semi").select(
        *messages.columns
    )


def repair_text(
    messages: DataFrame, is_valid: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate raw messages and return the accepted rows and an error report.

    Messages with an invalid timestamp cannot be ordered in the history and are rejected. Text that
    fails `is_valid` (by default, a check that a database can store it) is replaced with `Unknown`.
    """
    has_valid_ts = is_valid_epoch()
    has_valid_text = (
        is_storable() if is_valid is None else F.coalesce(is_valid, F.lit(False))
    )
    accepted = messages.filter(has_valid_ts).withColumn(
        "text", F.when(has_valid_text, F.expr("text")).otherwise(UNKNOWN)
    )
    errors = (
        messages.filter(~(has_valid_ts & has_valid_text))
        .select(*ARRIVAL_ORDER, *MESSAGE_KEY)
        .withColumns(
            {
                "problem": F.when(has_valid_ts, "bad_text").otherwise("bad_timestamp"),
                "stored_text": F.when(has_valid_ts, UNKNOWN),
            }
        )
    )
    return accepted, errors


def with_reaction_count(messages: DataFrame, reactions: DataFrame) -> DataFrame:
    """Add a `reactions` count to each message. Reactions are pre-aggregated, so the join is one-to-one."""
    counts = reactions.groupBy("message_id").agg(F.expr("count(*) AS reactions"))
    return messages.join(counts, "message_id", "left").fillna({"reactions": 0})


def channel_totals(messages: DataFrame, reactions: DataFrame) -> DataFrame:
    """Count messages and their reactions per channel, as control totals for a load."""
    return (
        with_reaction_count(messages, reactions)
        .groupBy("channel_id")
        .agg(F.expr("count(*) AS messages"), F.expr("sum(reactions) AS reactions"))
    )


def with_month(messages: DataFrame) -> DataFrame:
    """Add `month_key`. It is derived from the message key, so a message never changes partition."""
    return messages.withColumn("month_key", epoch_month())


def with_message_month(reactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Set each reaction's `month_key` to that of its message, or 0 if the message is missing."""
    months = with_month(messages).select("message_id", "month_key")
    return lookup_join(reactions.drop("month_key"), months, "message_id").fillna(
        {"month_key": 0}
    )
