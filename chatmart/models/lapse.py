"""Churn (lapse) prediction for recently active members."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.epochs import DAY, midnight_epoch, with_valid_time
from chatmart.models.classifier import with_probability
from chatmart.operators.messages import filter_authored, with_reaction_count
from chatmart.scratch import checkpoint


def _build_feature_snapshots(
    posts: DataFrame, cutoffs: Sequence[int], period_seconds: int
) -> DataFrame:
    """Build point-in-time features and lapse labels for members active in the period before each cutoff."""
    is_recent = f"age > 0 AND age <= {period_seconds}"
    feature_exprs = (
        f"count_if({is_recent})",
        f"count_if(age > 0 AND age <= {period_seconds // 3})",
        f"count_if(age > {period_seconds})",
        f"bit_count(bit_or(IF({is_recent}, shiftleft(1L, INT(age * 63 DIV {period_seconds})), 0)))",
        f"min(IF(age > 0, age, NULL)) / {DAY}",
        f"max(age) / {DAY}",
        f"sum(IF({is_recent}, reactions, 0))",
    )
    return (
        posts.withColumn("cut", F.explode(F.lit(list(cutoffs))))
        .selectExpr("cut", "member_id", "reactions", "cut - second AS age")
        .filter(f"age > -{period_seconds}")
        .groupBy("cut", "member_id")
        .agg(
            F.expr(f"count_if({is_recent}) AS recent_messages"),
            F.expr("count_if(age <= 0) = 0 AS label"),
            *(
                F.expr(f"log1p({expr}) AS feature_{i}")
                for i, expr in enumerate(feature_exprs)
            ),
        )
        .filter("recent_messages > 0")
    )


def predict_lapses(
    messages: DataFrame,
    reactions: DataFrame,
    cutoff: date,
    period_days: int = 90,
    training_periods: int = 3,
) -> DataFrame:
    """Predict the probability that a member who posted in the period before `cutoff` does not post in the next.

    Trains on snapshots taken 1 to `training_periods` full periods earlier, so every label is known
    by `cutoff`. `training_periods` limits only the labeled rows: features always cover the member's
    full history.
    """
    period_seconds = period_days * DAY
    cutoff_epoch = midnight_epoch(cutoff)
    posts = with_reaction_count(filter_authored(with_valid_time(messages)), reactions)
    cutoffs = [
        cutoff_epoch - lag * period_seconds for lag in range(training_periods + 1)
    ]
    snapshots = checkpoint(_build_feature_snapshots(posts, cutoffs, period_seconds))
    feature_cols = [
        column for column in snapshots.columns if column.startswith("feature_")
    ]
    scored = with_probability(
        snapshots.filter(f"cut = {cutoff_epoch}"),
        snapshots.filter(f"cut < {cutoff_epoch}"),
        feature_cols,
    )
    return scored.selectExpr(
        "member_id", "recent_messages", "label AS lapsed", "probability"
    )
