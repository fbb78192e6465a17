"""Queries that write a dataset's `landed_lines` to landing files and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart import schemas
from chatmart.operators import flatten
from chatmart.operators.flatten import list_length
from chatmart.operators.responses import deduplicate_responses
from chatmart.schemas import Endpoint
from chatmart.scratch import create_scratch_dir
from chatmart.sources.dataset import Dataset
from chatmart.sources.landing import write_landing_lines
from chatmart.sources.routing import quarantine_lines, read_valid_pages
from chatmart.sources.tables import Table


def _create_quarantine_table(spark: SparkSession) -> Table:
    return Table(spark, create_scratch_dir(spark, "quarantine"), schemas.QUARANTINE)


def _load_valid_pages(
    spark: SparkSession, data_dir: str, endpoint: Endpoint
) -> DataFrame:
    landing_dir = create_scratch_dir(spark, "landing")
    write_landing_lines(
        Dataset(spark, data_dir).landed_lines.filter(f"folder = '{endpoint.name}'"),
        landing_dir,
    )
    return deduplicate_responses(
        read_valid_pages(landing_dir, endpoint, _create_quarantine_table(spark))
    )


def read_member_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user listed in the landed member files."""
    pages = _load_valid_pages(spark, data_dir, schemas.MEMBER_LIST)
    return flatten.flatten_members(pages).drop("export_id")


def read_channel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per channel listed in the landed channel files, with its member count."""
    channels = flatten.flatten_channels(
        _load_valid_pages(spark, data_dir, schemas.CHANNEL_LIST)
    )
    channels_with_counts = channels.withColumn(
        "member_count", list_length("member_ids")
    )
    return channels_with_counts.drop("export_id", "member_ids")


def read_group_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user group listed in the landed files, with its user and channel counts."""
    groups = flatten.flatten_user_groups(
        _load_valid_pages(spark, data_dir, schemas.GROUP_LIST)
    )
    count_cols = {
        "user_count": list_length("member_ids"),
        "channel_count": list_length("channel_ids"),
    }
    return groups.withColumns(count_cols).drop("export_id", "member_ids", "channel_ids")


def read_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages in the landed history files, including refetched ones, with reaction counts."""
    messages = flatten.flatten_messages(
        _load_valid_pages(spark, data_dir, schemas.HISTORY)
    )
    reaction_count_sql = "aggregate(reactions.users, 0, (n, users) -> n + coalesce(array_size(users), 0))"
    messages_with_counts = messages.withColumn(
        "reaction_count", F.expr(f"coalesce({reaction_count_sql}, 0)")
    )
    return messages_with_counts.drop("export_id", "reactions")


def read_star_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel stars and message stars in the landed star files."""
    return flatten.flatten_stars(
        _load_valid_pages(spark, data_dir, schemas.STAR_LIST)
    ).drop("export_id")


def quarantine_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed or failed responses and return them with the failure reason."""
    quarantine = _create_quarantine_table(spark)
    lines = Dataset(spark, data_dir).landed_lines
    quarantine_lines(lines, quarantine, create_scratch_dir(spark, "landing"))
    return quarantine.read().drop("line_id")
