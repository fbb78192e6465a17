"""Member graph analytics: PageRank, connected components, shortest paths and community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.operators import graph
from chatmart.operators.joins import lookup_join
from chatmart.operators.messages import filter_authored
from chatmart.operators.ranking import top_per_group
from chatmart.reports.engagement import mention_counts
from chatmart.schemas import UNKNOWN
from chatmart.scratch import checkpoint, stage


def reactions_between(reactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one edge per reaction, from reactor (`source`) to author (`target`), excluding self-reactions."""
    authors = filter_authored(messages).selectExpr("message_id", "member_id AS target")
    reactors = reactions.filter("member_id != ''").selectExpr(
        "message_id", "member_id AS source"
    )
    return lookup_join(reactors, authors, "message_id", "inner").filter(
        "source != target"
    )


def _reaction_edges(reactions: DataFrame, messages: DataFrame) -> DataFrame:
    edges = reactions_between(reactions, messages)
    return edges.groupBy("source", "target").agg(F.expr("count(*) AS weight"))


def influence(reactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each member's PageRank, which gives more weight to reactions from influential members."""
    edges = checkpoint(_reaction_edges(reactions, messages))
    received_counts = edges.groupBy(F.expr("target AS node")).agg(
        F.expr("sum(weight) AS received")
    )
    return (
        graph.page_rank(edges)
        .join(received_counts, "node", "left")
        .selectExpr(
            "node AS member_id",
            "coalesce(received, 0) AS received",
            "score AS influence",
        )
    )


def find_reaction_circles(
    reactions: DataFrame, messages: DataFrame, min_messages: int = 2
) -> DataFrame:
    """Find connected components, linking members who each reacted to at least `min_messages` of the other's messages."""
    mutual_pairs = (
        reactions_between(reactions, messages)
        .groupBy("source", "target")
        .agg(F.expr("count(DISTINCT message_id) AS messages"))
        .filter(f"messages >= {min_messages}")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .groupBy("source", "target")
        .agg(F.expr("count(*) AS directions"))
        .filter("directions = 2")
    )
    edges = stage(graph.symmetrize_edges(mutual_pairs.drop("directions")))
    degrees = edges.groupBy(F.expr("source AS node")).agg(F.expr("count(*) AS ties"))
    return (
        graph.connected_components(edges)
        .join(degrees, "node")
        .selectExpr(
            "node AS member_id", "component AS circle_id", "size AS circle_size", "ties"
        )
    )


def hops_from_admins(
    reactions: DataFrame, messages: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each member's hop count to the nearest admin in the reaction graph, or null if unreachable."""
    edges = graph.symmetrize_edges(
        reactions_between(reactions, messages).drop("message_id")
    )
    admins = members.filter("is_admin").select("member_id")
    distances = graph.find_nearest_origin(stage(edges.distinct()), admins).selectExpr(
        "node AS member_id", "hops", "origin AS nearest_admin_id"
    )
    member_ids = members.filter(f"member_id != '{UNKNOWN}'").select("member_id")
    return member_ids.join(distances, "member_id", "left")


def detect_communities(
    reactions: DataFrame, messages: DataFrame, group_users: DataFrame
) -> DataFrame:
    """Assign members to communities by reactions and mentions, with each community's most similar user group.

    `group_similarity` is the Jaccard similarity between the community's and the group's members.
    The group columns are null if no member of the community belongs to a group.
    """
    mentions = mention_counts(messages).filter("author_id != mentioned_id")
    interactions = _reaction_edges(reactions, messages).union(mentions.drop("mentions"))
    edges = (
        graph.symmetrize_edges(interactions)
        .groupBy("source", "target")
        .agg(F.expr("sum(weight) AS weight"))
    )
    communities = graph.propagate_labels(checkpoint(edges)).toDF(
        "member_id", "community_id"
    )

    community_sizes = communities.groupBy("community_id").agg(
        F.expr("count(*) AS community_size")
    )
    group_sizes = group_users.groupBy("user_group_id").agg(
        F.expr("count(*) AS group_size")
    )
    overlaps = (
        lookup_join(group_users, communities, "member_id", "inner")
        .groupBy("community_id", "user_group_id")
        .agg(F.expr("count(*) AS shared"))
    )
    scored = lookup_join(
        lookup_join(overlaps, community_sizes, "community_id"),
        group_sizes,
        "user_group_id",
    )
    scored = scored.selectExpr(
        "community_id",
        "user_group_id AS closest_group_id",
        "shared / (community_size + group_size - shared) AS group_similarity",
    )
    order_by = [F.desc("group_similarity"), "closest_group_id"]
    closest_groups = top_per_group(scored, ["community_id"], order_by, 1, "place").drop(
        "place"
    )
    community_summary = community_sizes.join(closest_groups, "community_id", "left")
    return lookup_join(communities, community_summary, "community_id").select(
        "member_id", *community_summary.columns
    )
