"""Reaction prediction from a message's author, channel, length and words."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.epochs import midnight_epoch, with_valid_time
from chatmart.functions.text import words
from chatmart.models.classifier import with_probability
from chatmart.operators.enrich import with_author_kind
from chatmart.operators.joins import lookup_join
from chatmart.operators.messages import with_reaction_count
from chatmart.scratch import stage

# Smoothing: at this many messages, an author's or channel's own rate has the same weight as the global rate.
_PRIOR_MESSAGES = 30
# A word's lift is shrunk by half when it is this many standard errors from zero.
_SHRINKAGE_STRENGTH = 4
_FEATURES = (
    "author_odds",
    "channel_odds",
    "log_length",
    "is_blank",
    "is_bot",
    "lively",
    "dull",
)


def _with_log_odds(
    posts: DataFrame, train_df: DataFrame, key: str, base_rate: float, output_col: str
) -> DataFrame:
    """Target-encode `key` as the smoothed log odds of a reaction.

    Training rows use leave-one-out encoding to prevent target leakage.
    """
    label_counts = train_df.groupBy(key).agg(
        F.expr("count_if(label) AS hits"), F.expr("count_if(NOT label) AS misses")
    )
    positives_expr = f"coalesce(hits, 0) - INT(is_history AND label) + {_PRIOR_MESSAGES * base_rate}D"
    negatives_expr = f"coalesce(misses, 0) - INT(is_history AND NOT label) + {_PRIOR_MESSAGES * (1 - base_rate)}D"
    log_odds_expr = f"ln(({positives_expr}) / ({negatives_expr})) AS {output_col}"
    return lookup_join(posts, label_counts, key).selectExpr(
        *posts.columns, log_odds_expr
    )


def _word_weights(posts: DataFrame) -> DataFrame:
    """Return the maximum (`lively`) and minimum (`dull`) word weight of each post that contains words.

    A word's weight is the lift of its reaction rate over the base rate of all words, shrunk toward
    zero when it may be noise. As in `_with_log_odds`, training rows use leave-one-out encoding.
    """
    message_words = posts.withColumn("words", words("lower(text)")).selectExpr(
        "message_id",
        "INT(is_history) AS own_use",
        "INT(is_history AND label) AS own_hit",
        "explode(array_distinct(words)) AS word",
    )
    word_stats = stage(
        message_words.filter("own_use = 1")
        .groupBy("word")
        .agg(F.expr("count(*) AS uses"), F.expr("sum(own_hit) AS hits"))
    )
    base_rate = (
        word_stats.selectExpr("(sum(hits) + 1) / (sum(uses) + 2)").first()[0] or 0.5
    )
    smoothed_count = f"(uses - own_use + {_PRIOR_MESSAGES})"
    return (
        lookup_join(message_words, word_stats, "word", "inner")
        .withColumn(
            "lift",
            F.expr(
                f"(hits - own_hit - {base_rate}D * (uses - own_use)) / {smoothed_count}"
            ),
        )
        .withColumn(
            "surprise",
            F.expr(f"lift * lift * {smoothed_count} / {base_rate * (1 - base_rate)}D"),
        )
        .withColumn(
            "weight", F.expr(f"lift * surprise / (surprise + {_SHRINKAGE_STRENGTH**2})")
        )
        .groupBy("message_id")
        .agg(F.expr("max(weight) AS lively"), F.expr("min(weight) AS dull"))
    )


def reaction_chances(
    messages: DataFrame, reactions: DataFrame, members: DataFrame, cutoff: date
) -> DataFrame:
    """Train on messages before `cutoff` and predict the reaction probability of those on or after it."""
    labeled = with_reaction_count(with_valid_time(messages), reactions).selectExpr(
        "message_id",
        "member_id",
        "channel_id",
        "coalesce(text, '') AS text",
        f"second < {midnight_epoch(cutoff)} AS is_history",
        "reactions > 0 AS label",
    )
    labeled = stage(labeled.hint("rebalance"))
    length_features = labeled.selectExpr(
        "* EXCEPT (text)", "ln(1 + length(text)) AS log_length", "text = '' AS is_blank"
    )
    posts = stage(
        with_author_kind(length_features, members)
        .selectExpr("*", "author_kind = 'bot' AS is_bot")
        .join(_word_weights(labeled), "message_id", "left")
        .fillna(0, ["lively", "dull"])
    )
    train_df = posts.filter("is_history")
    base_rate = train_df.selectExpr("(count_if(label) + 1) / (count(*) + 2)").first()[0]
    posts = _with_log_odds(posts, train_df, "member_id", base_rate, "author_odds")
    posts = _with_log_odds(posts, train_df, "channel_id", base_rate, "channel_odds")
    scored = with_probability(
        posts.filter("NOT is_history"), posts.filter("is_history"), _FEATURES
    )
    return scored.selectExpr("message_id", "label AS has_reaction", "probability")
