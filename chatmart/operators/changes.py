"""Change detection between an incoming batch of history and the message and reaction tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.operators.flatten import explode_reactions
from chatmart.operators.joins import lookup_join, mark_candidates
from chatmart.operators.merge import find_new_records
from chatmart.operators.messages import with_month
from chatmart.operators.numbering import number_rows
from chatmart.schemas import MESSAGE_KEY, MESSAGE_MATCH, REACTION_KEY

_FIRST_SEEN = "min(struct(fetch_seq, item_index)) AS first_seen"


def get_max_message_id(messages: DataFrame, reactions: DataFrame) -> int:
    """Return the highest id in use, or 0. Checks reactions too, so new messages never inherit orphaned ones."""
    max_ids = messages.selectExpr("max(message_id)").union(
        reactions.selectExpr("max(message_id)")
    )
    return max((row[0] for row in max_ids.collect() if row[0] is not None), default=0)


def _number_new_messages(messages: DataFrame) -> DataFrame:
    is_existing = F.expr("stored_id IS NOT NULL")
    order_by = [is_existing, "first_seen.fetch_seq", "first_seen.item_index"]
    return number_rows(messages, order_by, "place").drop("first_seen")


def number_messages(copies: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each incoming message with its `stored_id` or, if new, its row number (`place`) in first-seen order."""
    incoming = copies.groupBy(*MESSAGE_MATCH).agg(F.expr(_FIRST_SEEN))
    existing = stored.selectExpr(*MESSAGE_KEY, "message_id AS stored_id")
    return _number_new_messages(incoming.join(existing, MESSAGE_MATCH, "left"))


def message_changes(copies: DataFrame, stored: DataFrame) -> DataFrame:
    """Build the change set for the message table, numbered as in `number_messages`.

    Returns `text`, `fetch_seq` and `month_key`, plus `action` (`inserted`, `updated` or
    `unchanged`), `first_export` and `is_newer` (the latest version is newer than the stored row
    and must be written). The result is staged, so it remains valid after `stored` is overwritten.
    """
    incoming = copies.groupBy(*MESSAGE_MATCH).agg(
        F.expr("max(struct(fetch_seq, item_index, text)) AS newest"),
        F.expr(_FIRST_SEEN),
        F.expr("min(export_id) AS first_export"),
    )
    existing = stored.selectExpr(
        *MESSAGE_KEY,
        "message_id AS stored_id",
        "text AS stored_text",
        "fetch_seq AS stored_seq",
    )
    changes = (
        incoming.join(existing, MESSAGE_MATCH, "left")
        .withColumn(
            "is_newer", F.expr("stored_seq IS NULL OR newest.fetch_seq > stored_seq")
        )
        .selectExpr(
            *MESSAGE_KEY,
            "IF(is_newer, newest.text, stored_text) AS text",
            "greatest(newest.fetch_seq, stored_seq) AS fetch_seq",
            """CASE WHEN stored_id IS NULL THEN 'inserted'
                    WHEN is_newer AND newest.text IS DISTINCT FROM stored_text THEN 'updated'
                    ELSE 'unchanged' END AS action""",
            "is_newer",
            "first_export",
            "first_seen",
            "stored_id",
        )
    )
    return _number_new_messages(with_month(changes))


def with_message_id(numbered_messages: DataFrame, max_id: int) -> DataFrame:
    """Add `message_id`: existing messages keep their id, and new ones get consecutive ids after `max_id`."""
    message_id = F.expr(f"coalesce(stored_id, place + {max_id})")
    return numbered_messages.withColumn("message_id", message_id).drop("place")


def upsert_messages(
    stored: DataFrame,
    changes: DataFrame,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert `changes` into the stored messages and return the merged result.

    Stored rows that are not update candidates keep their partitioning. All other rows pass through `arrange`.
    """
    upserts = changes.filter("is_newer")
    replaced_ids = upserts.filter("action != 'inserted'").select("message_id")
    marked = mark_candidates(stored, replaced_ids, "message_id")
    non_candidates = marked.filter("NOT is_candidate").select(*stored.columns)
    unmatched_candidates = (
        marked.filter("is_candidate")
        .join(replaced_ids, "message_id", "left_anti")
        .select(*stored.columns)
    )
    return non_candidates.unionByName(
        arrange(unmatched_candidates.unionByName(upserts.select(*stored.columns)))
    )


def new_reactions(
    copies: DataFrame, changes: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the reactions from any version of an incoming message that are not yet stored.

    Reactions missing from a later version are still included, because merges never delete.
    """
    message_ids = changes.select(*MESSAGE_KEY, "message_id", "month_key")
    incoming = lookup_join(
        explode_reactions(copies, MESSAGE_KEY), message_ids, MESSAGE_KEY, "inner"
    ).selectExpr("message_id", "reaction_name", "reactor_id AS member_id", "month_key")
    return find_new_records(stored, incoming, REACTION_KEY)
