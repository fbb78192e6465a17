"""Channel recommendations using cluster-based collaborative filtering.

Members are clustered into neighbourhoods by the channels they post in, then recommended the
channels their neighbours use. There are no pairwise comparisons of members or channels, so the
cost scales only with the number of observed (member, channel) pairs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.epochs import midnight_epoch, with_valid_time
from chatmart.operators.graph import heaviest_label
from chatmart.operators.joins import lookup_join
from chatmart.operators.messages import filter_authored
from chatmart.operators.numbering import number_rows
from chatmart.operators.ranking import top_per_group
from chatmart.scratch import checkpoint, stage


def posting_history(
    messages: DataFrame, members: DataFrame, channels: DataFrame, cutoff: date
) -> DataFrame:
    """Count `posts` per member and channel before `cutoff`, excluding bots and general channels."""
    post_counts = (
        filter_authored(with_valid_time(messages))
        .filter(f"second < {midnight_epoch(cutoff)}")
        .groupBy("member_id", "channel_id")
        .agg(F.expr("count(*) AS posts"))
    )
    post_counts = lookup_join(
        post_counts,
        members.filter("is_bot").select("member_id"),
        "member_id",
        "left_anti",
    )
    return lookup_join(
        post_counts,
        channels.filter("is_general").select("channel_id"),
        "channel_id",
        "left_anti",
    )


def _assign_neighbourhoods(history: DataFrame) -> DataFrame:
    """Return each member's `neighbourhood` and the number of channels they have posted in (`used`).

    Labels each member with their most active channel, then runs one round of label propagation
    from members to channels and back.
    """
    initial_labels = history.groupBy(F.expr("member_id AS node")).agg(
        F.expr("min(struct(-posts, channel_id)).channel_id AS label"),
        F.expr("count(*) AS used"),
    )
    weight_expr = "CAST(100 * log1p(posts) AS BIGINT) AS weight"
    edges_to_channels = history.selectExpr(
        "member_id AS source", "channel_id AS target", weight_expr
    )
    edges_to_members = history.selectExpr(
        "channel_id AS source", "member_id AS target", weight_expr
    )
    final_labels = heaviest_label(
        edges_to_members, heaviest_label(edges_to_channels, initial_labels)
    ).select("node", "label")
    return final_labels.join(initial_labels.drop("label"), "node").toDF(
        "member_id", "neighbourhood", "used"
    )


def recommend(history: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the `top_k` channels for each member, excluding those they have already posted in.

    Channels used in the member's neighbourhood are scored by the number of neighbours who post there
    (at least 1). All other channels score below 1, based on workspace-wide popularity.
    """
    history = stage(history)
    # Each member gets candidates from two rankings: their neighbourhood's and a workspace-wide fallback.
    rankings_expr = (
        "stack(2, true, neighbourhood, false, '') AS (is_local, neighbourhood)"
    )
    ranking_key = ["is_local", "neighbourhood"]
    member_rankings = checkpoint(_assign_neighbourhoods(history)).selectExpr(
        "member_id", "used", rankings_expr
    )
    ranked_channels = number_rows(
        lookup_join(history, member_rankings, "member_id")
        .groupBy(*ranking_key, "channel_id")
        .agg(F.expr("count(*) AS authors")),
        [*ranking_key, F.desc("authors"), "channel_id"],
        "place",
    )
    ranking_bounds = ranked_channels.groupBy(*ranking_key).agg(
        F.expr("min(place) AS first_place"), F.expr("max(place) AS last_place")
    )
    # The first `used + top_k` entries of a ranking always include the member's best unused channels.
    end_position = f"least(last_place, first_place + used + {top_k - 1})"
    candidate_positions = lookup_join(
        member_rankings, ranking_bounds, ranking_key
    ).selectExpr(
        "member_id", f"explode(sequence(first_place, {end_position})) AS place"
    )
    candidates = (
        lookup_join(candidate_positions, ranked_channels, "place")
        .groupBy("member_id", "channel_id")
        .agg(F.expr("max(IF(is_local, authors, authors / (authors + 1))) AS score"))
        .join(history, ["member_id", "channel_id"], "left_anti")
    )
    order_by = [F.desc("score"), "channel_id"]
    recommendations = top_per_group(
        candidates, ["member_id"], order_by, top_k, "suggestion_rank"
    )
    return recommendations.select("member_id", "suggestion_rank", "channel_id", "score")
