"""Audits of drift between the warehouse and the chat service, as merges overwrite but never delete."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatmart.functions.epochs import (
    MINUTE,
    epoch_value,
    is_valid_epoch,
    months_spanned,
)
from chatmart.operators import flatten
from chatmart.operators.joins import lookup_join
from chatmart.operators.merge import diff_rows, latest_per_key
from chatmart.operators.messages import with_month
from chatmart.operators.responses import (
    latest_complete_export_id,
    filter_by_export,
    filter_successful,
)
from chatmart.operators.sequences import with_previous, with_running_total
from chatmart.schemas import ARRIVAL_ORDER, MESSAGE_KEY, MESSAGE_MATCH, REACTION_KEY
from chatmart.scratch import checkpoint, stage
from chatmart.sources.tables import MONTH, collect_month_keys

# Versions of a message are sorted in chunks of this many consecutive responses.
_RESPONSES_PER_CHUNK = 65_536


def missed_reactions(
    pages: DataFrame, messages: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Diff the stored reactions against the latest landed version of each stored message."""
    landed = flatten.flatten_messages(filter_successful(pages), ["reactions"]).drop(
        "export_id"
    )
    latest_versions = checkpoint(
        latest_per_key(landed, MESSAGE_MATCH)
        .join(messages.select("message_id", *MESSAGE_KEY), MESSAGE_MATCH)
        .select("message_id", "reactions")
    )
    landed_reactions = flatten.explode_reactions(latest_versions, ["message_id"]).toDF(
        *REACTION_KEY
    )
    stored_reactions = lookup_join(
        reactions, latest_versions.select("message_id"), "message_id", "left_semi"
    )
    return diff_rows(
        stored_reactions.select(*REACTION_KEY),
        landed_reactions,
        "status",
        "removed",
        "missed",
    )


def edit_history(pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Return text changes between consecutive message versions, starting from the stored row.

    Edits are rare, so a first pass finds edited messages by shuffling only hashes. The full text
    is then sorted for those messages only.
    """
    landed = flatten.flatten_messages(filter_successful(pages), ["text"]).filter(
        is_valid_epoch()
    )
    stored = messages.selectExpr(*MESSAGE_KEY, "coalesce(text, '') AS text")
    # Stored rows get a null `fetch_seq`, so they sort first.
    all_versions = landed.unionByName(stored, allowMissingColumns=True).withColumns(
        {
            "message": F.xxhash64(*MESSAGE_KEY),
            "chunk": F.expr(f"fetch_seq DIV {_RESPONSES_PER_CHUNK}"),
        }
    )
    text_changed = F.expr("min(xxhash64(text)) != max(xxhash64(text)) AS varies")
    edited_keys = stage(
        all_versions.groupBy("message")
        .agg(text_changed)
        .filter("varies")
        .select("message")
    )
    versions = lookup_join(all_versions, edited_keys, "message", "left_semi").distinct()
    lagged = with_previous(versions, MESSAGE_KEY, "chunk", ARRIVAL_ORDER, ["text"])
    edits = checkpoint(lagged.filter("text != previous.text"))
    return with_running_total(
        edits, MESSAGE_KEY, "chunk", ARRIVAL_ORDER, "1"
    ).selectExpr(
        *MESSAGE_KEY,
        "CAST(running_total AS INT) AS edit_no",
        *ARRIVAL_ORDER,
        "previous.text AS old_text",
        "text AS new_text",
    )


def vanished_messages(
    pages: DataFrame, read_months: Callable[[list[int]], DataFrame]
) -> DataFrame:
    """Find stored messages missing from an export even though one of its pages spans their timestamp.

    Only month partitions that overlap a page are read, and messages are joined to exports on channel
    and month. Joining to every page would be quadratic in a busy channel, so a sweep line counts the
    page intervals that are open at each missing message's timestamp instead.
    """
    partition_cols = ["channel_id", "export_id"]
    items = flatten.flatten_history_items(filter_successful(pages))
    page_intervals = checkpoint(
        items.withColumn("time", epoch_value())
        .groupBy(*partition_cols, "fetch_seq")
        .agg(F.expr("min(time) AS opens"), F.expr("max(time) AS closes"))
        .filter("opens < closes")
    )
    export_bounds = (
        page_intervals.withColumn(MONTH, F.explode(months_spanned("opens", "closes")))
        .groupBy(*partition_cols, MONTH)
        .agg(F.expr("min(opens) AS opens"), F.expr("max(closes) AS closes"))
    )
    stored = with_month(
        read_months(collect_month_keys(export_bounds)).select(
            "message_id", *MESSAGE_KEY
        )
    )
    candidates = lookup_join(
        stored.withColumn("time", epoch_value()),
        export_bounds,
        ["channel_id", MONTH],
        "inner",
    )
    in_range = candidates.filter("time > opens AND time < closes")
    landed_keys = items.select(*MESSAGE_MATCH, "export_id").distinct()
    missing = in_range.join(landed_keys, landed_keys.columns, "left_anti").selectExpr(
        *partition_cols, "time", "0 AS step", "message_id", "epoch_ts"
    )
    boundary_events = page_intervals.selectExpr(
        *partition_cols, "stack(2, opens, 1, closes, -1) AS (time, step)"
    )
    events = missing.unionByName(boundary_events, allowMissingColumns=True)
    events = stage(events.selectExpr("*", f"time DIV {MINUTE} AS minute"))
    # Ties sort as interval end, message, interval start, which makes both bounds exclusive.
    return (
        with_running_total(events, partition_cols, "minute", ["time", "step"], "step")
        .filter("step = 0 AND running_total > 0")
        .groupBy("message_id", "channel_id", "epoch_ts")
        .agg(F.expr("min(export_id) AS first_missing_export"))
    )


def membership_changes(pages: DataFrame, channel_members: DataFrame) -> DataFrame:
    """Diff the stored channel memberships against the latest complete channel listing."""
    export_id = latest_complete_export_id(pages)
    incoming = flatten.explode_channel_members(filter_by_export(pages, export_id))
    stored = incoming if export_id is None else channel_members
    existing = stored.select("channel_id", "member_id").dropna()
    return diff_rows(existing, incoming.dropna(), "change", "left", "joined")


def attribute_history(
    entries: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of directory entries, with validity ranges given as export IDs.

    Each window partition holds at most one row per export.
    """
    state = F.struct(*attributes).alias("state")
    snapshots = entries.filter(f"{key} IS NOT NULL").select(
        key, "export_id", *ARRIVAL_ORDER, state
    )
    export_window = Window.partitionBy(key).orderBy("export_id")
    return (
        latest_per_key(snapshots, [key, "export_id"])
        .withColumn("before", F.lag("state").over(export_window))
        .filter("state IS DISTINCT FROM before")
        .select(
            key,
            F.row_number().over(export_window).alias("version_no"),
            "state.*",
            F.expr("export_id AS from_export"),
            F.lead("export_id").over(export_window).alias("until_export"),
        )
    )
