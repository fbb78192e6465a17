"""Enrichment through member and channel dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatmart.operators.joins import lookup_join
from chatmart.schemas import UNKNOWN


def member_names(members: DataFrame) -> DataFrame:
    return members.selectExpr("member_id", "name AS user_name")


def channel_names(channels: DataFrame) -> DataFrame:
    return channels.selectExpr("channel_id", "name AS channel_name")


def conform_to_dimension(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Map foreign keys missing from the dimension to its `Unknown` row, as in the message fact table."""
    joined = lookup_join(df, dimension.selectExpr(key, f"{key} AS _matched"), key)
    return joined.drop(key).withColumnRenamed("_matched", key).fillna({key: UNKNOWN})


def with_author_kind(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Add `author_kind`: `bot`, `human`, or `unknown` if the author is not in `members`."""
    author_kinds = members.selectExpr(
        "member_id", "IF(is_bot, 'bot', 'human') AS author_kind"
    )
    return lookup_join(messages, author_kinds, "member_id").fillna(
        {"author_kind": "unknown"}
    )
