"""Reports on user groups and their default channels, as of the latest complete group snapshot."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.epochs import month_key, with_valid_time
from chatmart.operators.enrich import channel_names, member_names
from chatmart.operators.flatten import group_rosters
from chatmart.operators.joins import salted_join, lookup_join
from chatmart.operators.responses import latest_snapshot
from chatmart.scratch import stage
from chatmart.session import run_concurrently


def _posts_in_default_channels(
    users: DataFrame, default_channels: DataFrame, post_counts: DataFrame
) -> DataFrame:
    """Return the `post_counts` of each group's users in that group's default channels.

    A bot may post in every channel and belong to every group, and a group may have many default
    channels. To limit join fan-out, each (group, user) pair is joined to whichever side has fewer
    rows for it, and the result is then matched against the other side.
    """
    rows_per_group = default_channels.groupBy("user_group_id").agg(
        F.expr("count(*) AS default_rows")
    )
    rows_per_member = post_counts.groupBy("member_id").agg(
        F.expr("count(*) AS post_rows")
    )
    fanout = lookup_join(users, rows_per_group, "user_group_id", "inner")
    fanout = lookup_join(fanout, rows_per_member, "member_id", "inner")
    with_channels = lookup_join(
        fanout.filter("default_rows <= post_rows"),
        default_channels,
        "user_group_id",
        "inner",
    )
    with_posts = lookup_join(
        fanout.filter("default_rows > post_rows"), post_counts, "member_id", "inner"
    )
    return lookup_join(
        with_channels, post_counts, ["member_id", "channel_id"], "inner"
    ).unionByName(
        lookup_join(with_posts, default_channels, default_channels.columns, "left_semi")
    )


def group_activity(group_pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate monthly activity per user group, overall and in the group's default channels."""
    counts = (
        with_valid_time(messages)
        .groupBy("member_id", "channel_id", month_key().alias("month_key"))
        .agg(F.expr("count(*) AS posts"))
    )
    dfs = (*group_rosters(latest_snapshot(group_pages)), counts)
    users, default_channels, post_counts = run_concurrently(
        messages.sparkSession, *(partial(stage, df) for df in dfs)
    )

    monthly_counts = post_counts.groupBy("member_id", "month_key").agg(
        F.expr("sum(posts) AS all_posts")
    )
    all_channel_posts = lookup_join(users, monthly_counts, "member_id", "inner")
    default_channel_posts = _posts_in_default_channels(
        users, default_channels, post_counts
    )
    totals = (
        all_channel_posts.unionByName(default_channel_posts, allowMissingColumns=True)
        .groupBy("user_group_id", "month_key")
        .agg(
            F.expr("count(all_posts) AS active_members"),
            F.expr("sum(all_posts) AS messages"),
            F.expr("coalesce(sum(posts), 0) AS default_channel_messages"),
        )
    )
    group_sizes = users.groupBy("user_group_id").agg(F.expr("count(*) AS group_size"))
    return totals.join(group_sizes, "user_group_id").select(
        "user_group_id", "month_key", "group_size", *totals.columns[2:]
    )


def group_channel_gaps(
    group_pages: DataFrame,
    channel_members: DataFrame,
    members: DataFrame,
    channels: DataFrame,
) -> DataFrame:
    """Find missing default channel memberships, excluding deleted members and archived channels."""
    users, default_channels = group_rosters(latest_snapshot(group_pages))
    current_members = member_names(members.filter("is_deleted IS NOT TRUE"))
    unarchived_channels = channel_names(channels.filter("is_archived IS NOT TRUE"))
    expected_memberships = salted_join(
        lookup_join(users, current_members, "member_id", "inner"),
        lookup_join(default_channels, unarchived_channels, "channel_id", "inner"),
        "user_group_id",
        spread_by="member_id",
    )
    memberships = channel_members.select("member_id", "channel_id").distinct()
    return lookup_join(
        expected_memberships, memberships, memberships.columns, "left_anti"
    ).select("user_group_id", "member_id", "channel_id", "user_name", "channel_name")
