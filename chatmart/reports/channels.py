"""Channel usage reports."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.epochs import (
    DAY,
    HOUR,
    MINUTE,
    midnight_epoch,
    with_valid_time,
    utc_timestamp,
)
from chatmart.operators import ranking
from chatmart.operators.enrich import member_names
from chatmart.operators.joins import lookup_join
from chatmart.operators.messages import filter_authored
from chatmart.operators.sequences import with_previous
from chatmart.operators.sessions import DEFAULT_GAP, sessions_with_participants
from chatmart.schemas import UNKNOWN


def conversation_sessions(messages: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Sessionize messages per channel, splitting after more than `gap` seconds of inactivity."""
    valid_messages = with_valid_time(messages).selectExpr(
        "channel_id", "day", "second", "nullif(member_id, '') AS author"
    )
    return sessions_with_participants(
        valid_messages, "channel_id", "author", gap
    ).select(
        "channel_id",
        utc_timestamp("started").alias("started_at"),
        utc_timestamp("ended").alias("ended_at"),
        "messages",
        "participants",
    )


def reply_times(messages: DataFrame) -> DataFrame:
    """Compute exact reply latency quantiles per channel.

    A reply is a message whose author differs from the previous message's author.
    """
    authored = filter_authored(with_valid_time(messages)).selectExpr(
        "*", f"second DIV {MINUTE} AS minute"
    )
    order_by = ["time", "message_id"]
    replies = (
        with_previous(
            authored, ["channel_id"], "minute", order_by, ["member_id", "second"]
        )
        .filter("member_id != previous.member_id")
        .selectExpr("channel_id", "second - previous.second AS delay")
    )
    delay_histogram = ranking.histogram(replies, ["channel_id"], "delay")
    return (
        ranking.with_group_size(delay_histogram, ["channel_id"])
        .groupBy("channel_id")
        .agg(
            F.expr("sum(frequency) AS replies"),
            ranking.quantile("delay", Fraction(1, 2)).alias("median_seconds"),
            ranking.quantile("delay", Fraction(9, 10)).alias("p90_seconds"),
            F.expr(f"sum(IF(delay <= {HOUR}, frequency, 0)) AS within_hour"),
        )
    )


def channel_health(
    channels: DataFrame,
    channel_members: DataFrame,
    messages: DataFrame,
    as_of: date,
    dormant_after_days: int = 90,
) -> DataFrame:
    """Return each channel's size, participation, last activity and status (active, dormant or archived)."""
    valid_messages = with_valid_time(messages).select(
        "channel_id", "member_id", "second"
    )
    memberships = channel_members.filter("member_id IS NOT NULL").selectExpr(
        "channel_id", "member_id", "true AS listed"
    )
    channel_totals = (
        valid_messages.unionByName(memberships, allowMissingColumns=True)
        .groupBy("channel_id", "member_id")
        .agg(
            F.expr("bool_or(listed) AS listed"),
            F.expr("count(second) AS posts"),
            F.expr("max(second) AS last_post"),
        )
        .groupBy("channel_id")
        .agg(
            F.expr("count_if(listed) AS members"),
            F.expr("sum(posts) AS messages"),
            F.expr("count_if(posts > 0 AND member_id != '') AS posters"),
            F.expr(
                "count_if(listed AND (posts = 0 OR member_id = '')) AS silent_members"
            ),
            F.expr("max(last_post) AS last_post"),
        )
    )
    active_since = midnight_epoch(as_of) - dormant_after_days * DAY
    status_expr = f"""CASE WHEN is_archived THEN 'archived'
                      WHEN last_post >= {active_since} THEN 'active' ELSE 'dormant' END"""
    return (
        channels.filter(f"channel_id != '{UNKNOWN}'")
        .selectExpr("channel_id", "name AS channel_name", "is_archived")
        .join(channel_totals, "channel_id", "left")
        .withColumns(
            {
                "last_message_at": utc_timestamp("last_post"),
                "status": F.expr(status_expr),
            }
        )
        .drop("is_archived", "last_post")
        .fillna(0)
    )


def top_posters(messages: DataFrame, members: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most active authors per channel and their share of all its messages."""
    author_counts = messages.groupBy("channel_id", "member_id").agg(
        F.expr("count(*) AS messages")
    )
    channel_totals = messages.groupBy("channel_id").agg(F.expr("count(*) AS total"))
    order_by = [F.desc("messages"), "member_id"]
    ranked = ranking.top_per_group(
        filter_authored(author_counts), ["channel_id"], order_by, top_n, "poster_rank"
    )
    return lookup_join(
        ranked.join(channel_totals, "channel_id"), member_names(members), "member_id"
    ).selectExpr(
        "channel_id",
        "poster_rank",
        "member_id",
        "user_name",
        "messages",
        "messages / total AS share",
    )
