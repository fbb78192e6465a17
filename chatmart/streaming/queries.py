"""Queries that backfill a stream from a dataset, restarting it midway, and return its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatmart import schemas
from chatmart.functions.epochs import date_key
from chatmart.operators.merge import with_unknown_row
from chatmart.operators.messages import channel_totals
from chatmart.schemas import HISTORY, MEMBER_LIST, TableSpec
from chatmart.scratch import create_scratch_dir
from chatmart.sources.dataset import Dataset
from chatmart.sources.routing import routing_summary
from chatmart.sources.tables import Table
from chatmart.streaming import loads, summaries
from chatmart.streaming.feeds import backfill
from chatmart.streaming.summaries import DailySummary
from chatmart.warehouse.working_copy import WorkingCopy


def _run_summary_stream(
    spark: SparkSession, data_dir: str, source_spec: TableSpec, summary: DailySummary
) -> str:
    root = create_scratch_dir(spark, "summary")
    backfill(
        Dataset(spark, data_dir).read(source_spec),
        source_spec,
        partial(summary.writer, root=root),
    )
    return root


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge all history pages into the message table and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = WorkingCopy(dataset)
    writer_factory = partial(loads.message_writer, warehouse=warehouse)
    backfill(dataset.pages(HISTORY), HISTORY.pages, writer_factory)
    return warehouse.messages.select(*schemas.MESSAGE_KEY, "text", "fetch_seq")


def stream_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream history pages and return the distinct reactions missing from the warehouse."""
    dataset = Dataset(spark, data_dir)
    late_reactions = Table(
        spark, create_scratch_dir(spark, "late-reactions"), loads.LATE_REACTIONS
    )
    writer_factory = partial(
        loads.late_reaction_writer, stored=dataset, late=late_reactions
    )
    backfill(dataset.pages(HISTORY), HISTORY.pages, writer_factory)
    return late_reactions.read().select(*late_reactions.spec.columns)


def stream_landed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge messages and their reactions directly from landing files, and count them by channel."""
    dataset = Dataset(spark, data_dir)
    warehouse = WorkingCopy(dataset)
    writer_factory = partial(loads.landed_history_writer, warehouse=warehouse)
    backfill(dataset.landed_lines, schemas.LANDED_LINES, writer_factory)
    return channel_totals(warehouse.messages, warehouse.reactions.distinct())


def stream_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge all user-directory pages into the member table and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = WorkingCopy(dataset)
    writer_factory = partial(loads.member_writer, warehouse=warehouse)
    backfill(dataset.pages(MEMBER_LIST), MEMBER_LIST.pages, writer_factory)
    # Each batch ensures the `Unknown` row exists, but no batch runs if the input is empty.
    members = with_unknown_row(warehouse.members, "member_id")
    return members.drop("image_url", "is_owner", "is_primary_owner", "is_bot")


def stream_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each landed line to its endpoint's table or to quarantine, and return counts per `folder`."""
    root = create_scratch_dir(spark, "responses")
    lines = Dataset(spark, data_dir).landed_lines
    backfill(lines, schemas.LANDED_LINES, partial(loads.routing_writer, root=root))
    return routing_summary(spark, root)


def stream_channel_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message counts per channel, deduplicating refetched messages."""
    root = _run_summary_stream(spark, data_dir, HISTORY.pages, summaries.CHANNEL_DAYS)
    return summaries.CHANNEL_DAYS.read(spark, root).select(
        "channel_id", date_key().alias("date_key"), "messages", "first_at", "last_at"
    )


def stream_member_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's sessions across all channels. A late message may merge two sessions."""
    root = _run_summary_stream(
        spark, data_dir, schemas.MESSAGES, summaries.MEMBER_SLOTS
    )
    return summaries.member_sessions(spark, root)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response, failure and rate-limit counts for history requests per ten-minute window."""
    root = _run_summary_stream(spark, data_dir, HISTORY.pages, summaries.FETCH_HEALTH)
    return summaries.FETCH_HEALTH.read(spark, root).drop("day")
