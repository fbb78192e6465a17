"""Entry points that run each report against a dataset or a warehouse root."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chatmart.reports import activity, channels, engagement, estimates, groups
from chatmart.schemas import GROUP_LIST, STAR_LIST
from chatmart.scratch import create_scratch_dir
from chatmart.sources.dataset import Dataset
from chatmart.sources.tables import Table


def channel_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, authors and reactions per channel and day."""
    dataset = Dataset(spark, data_dir)
    return activity.channel_daily_activity(
        dataset.messages, dataset.reactions, dataset.members, dataset.channels
    )


def activity_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekday-by-hour heat map of messages from people, bots and unknown authors."""
    dataset = Dataset(spark, data_dir)
    return activity.weekday_hour_grid(dataset.messages, dataset.members)


def clock_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension with message counts per second; scheduled posts show as spikes."""
    return activity.clock_activity(Dataset(spark, data_dir).messages)


def local_time_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate people's messages by hour in each author's local time zone."""
    dataset = Dataset(spark, data_dir)
    return activity.local_time_activity(dataset.messages, dataset.members)


def fiscal_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by fiscal month, with fiscal quarter and year subtotals and a grand total."""
    return activity.fiscal_rollup(Dataset(spark, data_dir).messages)


def holiday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare message volume on each holiday with one week before and one week after."""
    return activity.holiday_activity(Dataset(spark, data_dir).messages)


def rolling_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active authors for every day of the workspace's history."""
    return activity.rolling_active_members(Dataset(spark, data_dir).messages)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly author retention, with cohorts defined by month of first message."""
    return activity.cohort_retention(Dataset(spark, data_dir).messages)


def conversation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages per channel, splitting after more than 30 minutes of inactivity."""
    return channels.conversation_sessions(Dataset(spark, data_dir).messages)


def channel_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply latency statistics per channel."""
    return channels.reply_times(Dataset(spark, data_dir).messages)


def channel_health(
    spark: SparkSession, data_dir: str, as_of: date = date(2016, 7, 1)
) -> DataFrame:
    """Return each channel's size, silent members and last activity, to identify channels to archive."""
    dataset = Dataset(spark, data_dir)
    return channels.channel_health(
        dataset.channels, dataset.channel_members, dataset.messages, as_of
    )


def top_posters_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active authors per channel and their share of its messages."""
    dataset = Dataset(spark, data_dir)
    return channels.top_posters(dataset.messages, dataset.members)


def member_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member with message, channel and reaction counts."""
    dataset = Dataset(spark, data_dir)
    return engagement.member_scorecard(
        dataset.members, dataset.messages, dataset.reactions, dataset.channel_members
    )


def top_reacted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten messages per month by reaction count."""
    dataset = Dataset(spark, data_dir)
    return engagement.top_reacted_messages(
        dataset.messages, dataset.reactions, dataset.members, dataset.channels
    )


def reaction_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month usage of each reaction emoji."""
    dataset = Dataset(spark, data_dir)
    return engagement.reaction_trend(dataset.reactions, dataset.messages)


def mention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per author and mentioned member, parsed from message markup."""
    dataset = Dataset(spark, data_dir)
    return engagement.mention_pairs(dataset.messages, dataset.members)


def most_starred_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members who starred each message and join to the stored messages."""
    dataset = Dataset(spark, data_dir)
    return engagement.starred_messages(dataset.pages(STAR_LIST), dataset.messages)


def group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly activity per user group, overall and in the group's default channels."""
    dataset = Dataset(spark, data_dir)
    return groups.group_activity(dataset.pages(GROUP_LIST), dataset.messages)


def group_channel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user group members who have not joined one of the group's default channels."""
    dataset = Dataset(spark, data_dir)
    return groups.group_channel_gaps(
        dataset.pages(GROUP_LIST),
        dataset.channel_members,
        dataset.members,
        dataset.channels,
    )


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per channel and month, then merge them to estimate authors at every rollup level."""
    sketch_table = Table(
        spark, create_scratch_dir(spark, "sketches"), estimates.AUTHOR_SKETCHES
    )
    sketch_table.replace(estimates.author_sketches(Dataset(spark, data_dir).messages))
    return estimates.active_authors(sketch_table.read())


def approx_message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message length quantiles by month for people, bots and unknown authors."""
    dataset = Dataset(spark, data_dir)
    return estimates.message_length_quantiles(dataset.messages, dataset.members)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words per year, for a word cloud."""
    return estimates.frequent_words(Dataset(spark, data_dir).messages)
