"""Named queries that run the audits against a dataset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatmart.audits import coverage, drift, fetching, integrity
from chatmart.operators.flatten import flatten_channels, flatten_members
from chatmart.operators.responses import filter_successful
from chatmart.schemas import (
    CHANNEL_LIST,
    ENDPOINTS,
    HISTORY,
    MEMBER_LIST,
    MESSAGES,
    STAR_LIST,
)
from chatmart.sources.dataset import Dataset

# Maximum lengths of the free-text columns in a relational copy of the warehouse, in UTF-16 code units.
MEMBER_MAX_LENGTHS = dict.fromkeys(
    ("name", "real_name", "time_zone", "email", "image_url"), 255
)
CHANNEL_MAX_LENGTHS = dict.fromkeys(("name", "topic", "purpose"), 255)
REACTION_MAX_LENGTHS = {"reaction_name": 50}


def failed_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize responses by endpoint, export and outcome."""
    dataset = Dataset(spark, data_dir)
    return fetching.summarize_responses(
        {endpoint.name: dataset.pages(endpoint) for endpoint in ENDPOINTS}
    )


def out_of_scope_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history and star pages that a load would skip for each unknown channel or member."""
    dataset = Dataset(spark, data_dir)
    history = fetching.find_out_of_scope_ids(
        dataset.pages(HISTORY), HISTORY, dataset.channels
    )
    return history.union(
        fetching.find_out_of_scope_ids(
            dataset.pages(STAR_LIST), STAR_LIST, dataset.members
        )
    )


def paging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose next page never landed, so that it can be refetched."""
    dataset = Dataset(spark, data_dir)
    history = fetching.find_history_gaps(dataset.pages(HISTORY))
    return history.union(fetching.find_star_gaps(dataset.pages(STAR_LIST)))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known channels and members with no successful page in the latest export."""
    dataset = Dataset(spark, data_dir)
    history = fetching.find_unfetched_ids(
        dataset.pages(HISTORY), HISTORY, dataset.channels
    )
    return history.union(
        fetching.find_unfetched_ids(
            dataset.pages(STAR_LIST), STAR_LIST, dataset.members
        )
    )


def load_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's window and stored message count, flagging rewound high-water marks."""
    dataset = Dataset(spark, data_dir)
    return coverage.get_run_windows(dataset.load_log, dataset.messages)


def missed_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reactions that were added or removed after their message was loaded."""
    dataset = Dataset(spark, data_dir)
    return drift.missed_reactions(
        dataset.pages(HISTORY), dataset.messages, dataset.reactions
    )


def message_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare successive message versions to recover the text edits that the merge overwrites."""
    dataset = Dataset(spark, data_dir)
    return drift.edit_history(dataset.pages(HISTORY), dataset.messages)


def vanished_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored messages that are missing from a later fetch of the same time range."""
    dataset = Dataset(spark, data_dir)
    return drift.vanished_messages(
        dataset.pages(HISTORY), partial(dataset.read, MESSAGES)
    )


def channel_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members who joined or left each channel according to the latest complete listing."""
    dataset = Dataset(spark, data_dir)
    return drift.membership_changes(
        dataset.pages(CHANNEL_LIST), dataset.channel_members
    )


def member_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of member names, time zones and status, which the upsert overwrites."""
    entries = flatten_members(
        filter_successful(Dataset(spark, data_dir).pages(MEMBER_LIST))
    )
    tracked_cols = ("name", "real_name", "time_zone", "is_admin", "is_deleted")
    return drift.attribute_history(entries, "member_id", tracked_cols)


def channel_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of channel names, topics, purposes and status, which the upsert overwrites."""
    entries = flatten_channels(
        filter_successful(Dataset(spark, data_dir).pages(CHANNEL_LIST))
    )
    return drift.attribute_history(
        entries, "channel_id", ("name", "topic", "purpose", "is_archived")
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank and orphaned values of each foreign key."""
    dataset = Dataset(spark, data_dir)
    return integrity.orphan_key_audit(
        dataset.messages,
        dataset.reactions,
        dataset.members,
        dataset.channels,
        dataset.channel_members,
    )


def column_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the free-text values that would exceed the column lengths of a relational database."""
    dataset = Dataset(spark, data_dir)
    return (
        integrity.count_length_violations(
            dataset.members, "stored_members", MEMBER_MAX_LENGTHS
        )
        .union(
            integrity.count_length_violations(
                dataset.channels, "stored_channels", CHANNEL_MAX_LENGTHS
            )
        )
        .union(
            integrity.count_length_violations(
                dataset.reactions, "stored_reactions", REACTION_MAX_LENGTHS
            )
        )
    )
