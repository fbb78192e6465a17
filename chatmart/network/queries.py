"""Entry points for running the graph analytics on a dataset or warehouse root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatmart.network import members
from chatmart.operators.flatten import group_rosters
from chatmart.operators.responses import latest_snapshot
from chatmart.operators.similarity import most_similar_sets
from chatmart.schemas import GROUP_LIST
from chatmart.sources.dataset import Dataset


def member_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score members by PageRank, which gives more weight to reactions from influential members."""
    data = Dataset(spark, data_dir)
    return members.influence(data.reactions, data.messages)


def reaction_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of members who react to each other's messages."""
    data = Dataset(spark, data_dir)
    return members.find_reaction_circles(data.reactions, data.messages)


def hops_from_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's distance to the nearest admin in the reaction graph, to find isolated members."""
    data = Dataset(spark, data_dir)
    return members.hops_from_admins(data.reactions, data.messages, data.members)


def member_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities from reactions and mentions, and match each to its most similar user group."""
    data = Dataset(spark, data_dir)
    group_users, _ = group_rosters(latest_snapshot(data.pages(GROUP_LIST)))
    return members.detect_communities(data.reactions, data.messages, group_users)


def channel_overlap(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each channel's `count` most similar channels by membership, as candidates for merging."""
    memberships = Dataset(spark, data_dir).channel_members.select(
        "channel_id", "member_id"
    )
    return most_similar_sets(memberships, count).toDF(
        "channel_id", "overlap_rank", "other_channel_id", "shared_members", "similarity"
    )
