"""Entry points for running the models on a dataset or warehouse root."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chatmart.models import forecast, lapse, reactions, recommend, segments, topics
from chatmart.sources.dataset import Dataset


def predict_reactions(
    spark: SparkSession, data_dir: str, cut: date = date(2016, 1, 1)
) -> DataFrame:
    """Train on messages before `cut` and predict the probability that each later one gets a reaction."""
    data = Dataset(spark, data_dir)
    return reactions.reaction_chances(data.messages, data.reactions, data.members, cut)


def predict_member_lapse(
    spark: SparkSession,
    data_dir: str,
    cut: date = date(2016, 4, 1),
    training_periods: int = 3,
) -> DataFrame:
    """Predict the probability that a member who posted in the 90 days before `cut` does not post in the next 90."""
    data = Dataset(spark, data_dir)
    return lapse.predict_lapses(
        data.messages, data.reactions, cut, training_periods=training_periods
    )


def forecast_daily_messages(
    spark: SparkSession, data_dir: str, cut: date = date(2016, 6, 3)
) -> DataFrame:
    """Return forecast and actual daily message counts per active channel for the four weeks from `cut`."""
    return forecast.daily_forecast(Dataset(spark, data_dir).messages, cut)


def recommend_channels(
    spark: SparkSession, data_dir: str, cut: date = date(2016, 1, 1)
) -> DataFrame:
    """Recommend five channels per member, based on where similar members posted before `cut`."""
    data = Dataset(spark, data_dir)
    history = recommend.posting_history(data.messages, data.members, data.channels, cut)
    return recommend.recommend(history)


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into five segments by message and reaction activity."""
    data = Dataset(spark, data_dir)
    return segments.cluster_members(data.messages, data.reactions)


def channel_topics(
    spark: SparkSession, data_dir: str, count: int = 12, iterations: int = 20
) -> DataFrame:
    """Fit a topic model on the workspace's messages and return each channel's topic distribution."""
    data = Dataset(spark, data_dir)
    return topics.channel_topics(data.messages, data.channels, count, iterations)
