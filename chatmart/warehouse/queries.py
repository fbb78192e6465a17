"""Queries for a dataset's reporting views, generated dimensions and table storage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart import schemas
from chatmart.functions.calendar import DEFAULT_FISCAL_OFFSET
from chatmart.functions.epochs import Epoch, months_between
from chatmart.operators import messages
from chatmart.operators.flatten import flatten_members
from chatmart.operators.merge import upsert_members
from chatmart.operators.responses import filter_successful
from chatmart.scratch import create_scratch_dir
from chatmart.sources.dataset import Dataset
from chatmart.sources.jdbc import Database
from chatmart.sources.landing import endpoint_pages
from chatmart.sources.tables import Table
from chatmart.warehouse import dimensions
from chatmart.warehouse.store import Warehouse
from chatmart.warehouse.views import VIEW_DEFINITIONS, register_views, view

_MESSAGE_COLUMNS = ("message_id", *schemas.MESSAGE_KEY, "text")
_FISCAL_COLUMNS = (
    "fiscal_month",
    "fiscal_quarter",
    "fiscal_quarter_name",
    "fiscal_year",
)


def fact_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its author, channel, date and time keys. Unmatched IDs become `Unknown`."""
    dataset = Dataset(spark, data_dir)
    return view(
        "fact_message",
        messages=dataset.messages,
        members=dataset.members,
        channels=dataset.channels,
    )


def dim_reaction_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reaction with the username and full name of the member who gave it."""
    dataset = Dataset(spark, data_dir)
    return view(
        "dim_reaction_given", reactions=dataset.reactions, members=dataset.members
    )


def dim_reaction_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message that received a reaction, with its author's username and full name."""
    dataset = Dataset(spark, data_dir)
    return view(
        "dim_reaction_received",
        reactions=dataset.reactions,
        messages=dataset.messages,
        members=dataset.members,
    )


def dim_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member dimension after upserting the user directory from the landing zone."""
    dataset = Dataset(spark, data_dir)
    pages_df = filter_successful(
        endpoint_pages(dataset.landed_lines, schemas.MEMBER_LIST)
    )
    return view(
        "dim_member", members=upsert_members(dataset.members, flatten_members(pages_df))
    )


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel with its creation time as a timestamp, a date key and a time key."""
    return view("dim_channel", channels=Dataset(spark, data_dir).channels)


def fact_channel_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel memberships with member and channel names."""
    dataset = Dataset(spark, data_dir)
    return view(
        "fact_channel_member",
        channel_members=dataset.channel_members,
        members=dataset.members,
        channels=dataset.channels,
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date dimension covering all message dates and return its base columns."""
    years = dimensions.years_covering(Dataset(spark, data_dir).messages)
    dates_table = Table(spark, create_scratch_dir(spark, "calendar"), schemas.DATES)
    dates_table.replace(dimensions.full_calendar(spark, years))
    return dates_table.read().drop("holiday_text", *_FISCAL_COLUMNS)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holidays for every year the date dimension must cover."""
    years = dimensions.years_covering(Dataset(spark, data_dir).messages)
    dates_df = dimensions.with_holidays(
        dimensions.calendar_for_years(spark, years), "date"
    )
    return dates_df.select("date_key", "holiday_text").filter(
        "holiday_text IS NOT NULL"
    )


def fiscal_calendar(
    spark: SparkSession,
    data_dir: str,
    offsets: Sequence[int] = (DEFAULT_FISCAL_OFFSET, 0, -3),
) -> DataFrame:
    """Return each date's fiscal periods, by default for years starting in October, January and April."""
    years = dimensions.years_covering(Dataset(spark, data_dir).messages)
    dates_df = dimensions.calendar_for_years(spark, years)
    date_offsets_df = dates_df.withColumn(
        "month_offset", F.explode(F.lit(list(offsets)))
    )
    fiscal_df = dimensions.with_fiscal(date_offsets_df, "date", "month_offset")
    return fiscal_df.select("date_key", "month_offset", *_FISCAL_COLUMNS)


def history_window(
    spark: SparkSession,
    data_dir: str,
    oldest: Epoch = 1_451_606_400,
    latest: Epoch = 1_459_468_800,
    channel_id: str | None = None,
) -> DataFrame:
    """Return messages with `oldest < time <= latest`. Defaults to the first quarter of 2016."""
    messages_df = Dataset(spark, data_dir).read(
        schemas.MESSAGES, months_between(oldest, latest)
    )
    return messages.filter_history_window(
        messages_df, oldest, latest, channel_id
    ).select(*_MESSAGE_COLUMNS)


def search_messages(
    spark: SparkSession,
    data_dir: str,
    channel_name: str = "general",
    term: str = "deploy",
) -> DataFrame:
    """Return messages in the named channel that contain `term` (case-insensitive)."""
    dataset = Dataset(spark, data_dir)
    matches_df = messages.search_messages(
        dataset.messages, dataset.channels, channel_name, term
    )
    return matches_df.select(*_MESSAGE_COLUMNS)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight reporting views and query each by name for its row and column counts."""

    def get_view_stats(view_name: str) -> DataFrame:
        column_count = len(spark.table(view_name).columns)
        return spark.sql(
            f"SELECT '{view_name}' AS view_name, count(*) AS row_count, {column_count} AS column_count"
            f" FROM {view_name}"
        )

    register_views(Dataset(spark, data_dir))
    return reduce(DataFrame.union, map(get_view_stats, VIEW_DEFINITIONS))


def write_monthly_tables(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: Sequence[int] = (),
) -> DataFrame:
    """Write messages and reactions partitioned by month, and return control totals from the output.

    Writes to a scratch directory unless `root` is given. If `months` is given, overwrites only those partitions.
    """
    warehouse = Warehouse(spark, root or create_scratch_dir(spark, "warehouse"))
    warehouse.import_months(Dataset(spark, data_dir), months)
    messages_df = warehouse.messages.selectExpr(
        "month_key", "true AS is_message", "text"
    )
    reactions_df = warehouse.reactions.selectExpr("month_key", "false", "NULL")
    return (
        messages_df.union(reactions_df)
        .groupBy("month_key")
        .agg(
            F.expr("count_if(is_message) AS messages"),
            F.expr("count_if(NOT is_message) AS reactions"),
            F.expr("count_if(is_message AND text IS NULL) AS null_texts"),
            F.expr("coalesce(sum(length(text)), 0) AS text_chars"),
        )
    )
