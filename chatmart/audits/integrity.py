"""Referential integrity and column length checks, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.text import utf16_length
from chatmart.sources.tables import create_literal_df


def count_orphan_keys(
    parent_keys: DataFrame, foreign_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the values of each named foreign key that are blank or missing from `parent_keys`.

    Every input DataFrame has one column. IDs are aggregated before the join to avoid skew from hot keys.
    """
    labeled_ids = (
        fk_df.toDF("id").selectExpr(f"'{name}' AS link_name", "id", "1 AS uses")
        for name, fk_df in foreign_keys.items()
    )
    # Ensure that foreign keys with no rows still appear in the result.
    zero_counts = create_literal_df(
        parent_keys.sparkSession,
        {"link_name": "string", "uses": "int"},
        [(name, 0) for name in foreign_keys],
    )
    return (
        reduce(DataFrame.union, labeled_ids)
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("link_name", "id")
        .agg(F.expr("sum(uses) AS uses"))
        .join(parent_keys.toDF("key"), F.expr("id = key"), "left")
        .withColumn("blank", F.expr("coalesce(CAST(id AS STRING), '') = ''"))
        .groupBy("link_name")
        .agg(
            F.expr("sum(uses) AS total_rows"),
            F.expr("sum(IF(blank, uses, 0)) AS blank_rows"),
            F.expr("sum(IF(NOT blank AND key IS NULL, uses, 0)) AS orphan_rows"),
            F.expr("count_if(NOT blank AND key IS NULL) AS orphan_ids"),
        )
    )


def orphan_key_audit(
    messages: DataFrame,
    reactions: DataFrame,
    members: DataFrame,
    channels: DataFrame,
    channel_members: DataFrame,
) -> DataFrame:
    """Count blank and orphaned foreign keys, which the views omit or show as `Unknown`."""
    member_fks = {
        "message_author": messages.select("member_id"),
        "reaction_member": reactions.select("member_id"),
        "membership_member": channel_members.select("member_id"),
        "channel_creator": channels.select("creator_member_id"),
    }
    channel_fks = {
        "message_channel": messages.select("channel_id"),
        "membership_channel": channel_members.select("channel_id"),
    }
    message_fks = {"reaction_message": reactions.select("message_id")}
    return (
        count_orphan_keys(members.select("member_id"), member_fks)
        .union(count_orphan_keys(channels.select("channel_id"), channel_fks))
        .union(count_orphan_keys(messages.select("message_id"), message_fks))
    )


def count_length_violations(
    df: DataFrame, table_name: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Count the values that exceed each column's limit in `max_lengths`, in a single table scan."""
    lengths = df.select(*(utf16_length(column).alias(column) for column in max_lengths))
    stats_sql = ", ".join(
        f"""struct('{column}' AS column_name, {limit} AS length_limit,
                   count({column}) AS filled_rows, max({column}) AS max_length,
                   count_if({column} > {limit}) AS too_long)"""
        for column, limit in max_lengths.items()
    )
    return lengths.selectExpr(f"array({stats_sql}) AS findings").selectExpr(
        f"'{table_name}' AS table_name", "inline(findings)"
    )
