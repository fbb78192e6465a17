"""Engagement reports on reactions, mentions and stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatmart.functions.epochs import month_key, month_number, with_valid_time
from chatmart.functions.text import extract_mentioned_ids
from chatmart.operators.enrich import channel_names, member_names
from chatmart.operators.flatten import message_stars
from chatmart.operators.joins import lookup_join
from chatmart.operators.messages import filter_authored, with_reaction_count
from chatmart.operators.ranking import top_per_group, with_rank
from chatmart.operators.responses import latest_snapshot_per_key
from chatmart.schemas import UNKNOWN
from chatmart.scratch import checkpoint


def author_totals(messages: DataFrame, reactions: DataFrame) -> DataFrame:
    """Aggregate messages posted and reactions received per `member_id`."""
    return (
        with_reaction_count(messages, reactions)
        .groupBy("member_id")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT channel_id) AS channels_posted"),
            F.expr("sum(reactions) AS reactions_received"),
            F.expr("count_if(reactions > 0) AS messages_with_reactions"),
        )
    )


def reactor_totals(reactions: DataFrame) -> DataFrame:
    """Count reactions given per `member_id`, including those whose message no longer exists."""
    return reactions.groupBy("member_id").agg(F.expr("count(*) AS reactions_given"))


def member_scorecard(
    members: DataFrame,
    messages: DataFrame,
    reactions: DataFrame,
    channel_members: DataFrame,
) -> DataFrame:
    """Return one row per member with message, channel and reaction counts."""
    membership_counts = channel_members.groupBy("member_id").agg(
        F.expr("count(DISTINCT channel_id) AS channels_joined")
    )
    return (
        member_names(members)
        .filter(f"member_id != '{UNKNOWN}'")
        .join(author_totals(messages, reactions), "member_id", "left")
        .join(reactor_totals(reactions), "member_id", "left")
        .join(membership_counts, "member_id", "left")
        .select(
            "member_id",
            "user_name",
            "messages",
            "channels_posted",
            "channels_joined",
            "reactions_given",
            "reactions_received",
            "messages_with_reactions",
        )
        .fillna(0)
    )


def _message_months(messages: DataFrame) -> DataFrame:
    return with_valid_time(messages).select(
        "message_id", month_key().alias("month_key")
    )


def top_reacted_messages(
    messages: DataFrame,
    reactions: DataFrame,
    members: DataFrame,
    channels: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` messages per month by reaction count.

    Ranking runs on ids only. The result has at most `top_n` rows per month, so it is broadcast
    to join the message text and reaction details, which avoids shuffling the text.
    """
    reaction_counts = reactions.groupBy("message_id").agg(
        F.expr("count(*) AS reactions")
    )
    reacted_messages = _message_months(messages).join(reaction_counts, "message_id")
    order_by = [F.desc("reactions"), "message_id"]
    top_messages = checkpoint(
        top_per_group(reacted_messages, ["month_key"], order_by, top_n, "message_rank")
    )
    details = (
        reactions.join(F.broadcast(top_messages.select("message_id")), "message_id")
        .groupingSets(
            [("message_id", "reaction_name"), ("message_id", "member_id")],
            "message_id",
            "reaction_name",
            "member_id",
        )
        .agg(F.expr("count(*) AS uses"))
        .groupBy("message_id")
        .agg(
            F.expr("count(member_id) AS reactors"),
            F.expr(
                "min_by(reaction_name, struct(reaction_name IS NULL, -uses, reaction_name))"
            ).alias("top_reaction"),
        )
    )
    texts = messages.select("message_id", "channel_id", "member_id", "text")
    enriched = texts.join(F.broadcast(top_messages), "message_id").join(
        F.broadcast(details), "message_id"
    )
    enriched = lookup_join(enriched, channel_names(channels), "channel_id")
    return lookup_join(enriched, member_names(members), "member_id").select(
        "month_key",
        "message_rank",
        "message_id",
        "channel_name",
        "user_name",
        "text",
        "reactions",
        "reactors",
        "top_reaction",
    )


def reaction_trend(reactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each emoji's monthly count, share of the monthly total and previous month's count."""
    monthly_counts = checkpoint(
        lookup_join(
            reactions.drop("month_key"),
            _message_months(messages),
            "message_id",
            "inner",
        )
        .groupBy("month_key", "reaction_name")
        .agg(
            F.expr("count(*) AS reactions"),
            F.expr("count(DISTINCT member_id) AS reactors"),
        )
    )
    # The broadcast totals and each window partition are small: at most one row per month.
    monthly_totals = F.broadcast(
        monthly_counts.groupBy("month_key").agg(F.expr("sum(reactions) AS total"))
    )
    prev_month_window = (
        Window.partitionBy("reaction_name").orderBy(month_number()).rangeBetween(-1, -1)
    )
    return monthly_counts.join(monthly_totals, "month_key").select(
        *monthly_counts.columns,
        F.expr("reactions / total AS share"),
        F.coalesce(F.sum("reactions").over(prev_month_window), F.lit(0)).alias(
            "previous_reactions"
        ),
    )


def mention_counts(messages: DataFrame) -> DataFrame:
    """Count mentions and distinct messages per (`author_id`, `mentioned_id`) pair."""
    return (
        filter_authored(messages)
        .filter("contains(text, '<@')")
        .select(
            F.expr("member_id AS author_id"),
            "message_id",
            F.explode(extract_mentioned_ids()).alias("mentioned_id"),
        )
        .groupBy("author_id", "mentioned_id")
        .agg(
            F.expr("count(*) AS mentions"),
            F.expr("count(DISTINCT message_id) AS messages"),
        )
    )


def mention_pairs(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Return mention counts enriched with the mentioned member's stored name."""
    mentioned_names = members.selectExpr(
        "member_id AS mentioned_id", "name AS mentioned_name"
    )
    return lookup_join(
        mention_counts(messages), mentioned_names, "mentioned_id"
    ).select("author_id", "mentioned_id", "mentioned_name", "mentions", "messages")


def starred_messages(star_pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each starred message's star count, rank within its channel and stored id, if any."""
    join_keys = ["epoch_ts", "channel_id", "author_id"]
    star_counts = checkpoint(
        message_stars(latest_snapshot_per_key(star_pages, "member_id"))
        .filter("channel_id IS NOT NULL AND epoch_ts IS NOT NULL")
        .withColumn("author_id", F.expr("coalesce(message_member_id, '')"))
        .groupBy(*join_keys)
        .agg(F.expr("count(DISTINCT member_id) AS stars"))
    )
    stored_messages = messages.selectExpr(
        "channel_id", "member_id AS author_id", "epoch_ts", "message_id"
    )
    ranked = with_rank(star_counts, ["channel_id"], "stars", "star_rank")
    return ranked.join(stored_messages, join_keys, "left").select(
        "channel_id", "author_id", "epoch_ts", "stars", "star_rank", "message_id"
    )
