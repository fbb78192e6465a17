"""Streaming versions of the loads. No time window is applied: every landed page is merged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chatmart import schemas
from chatmart.functions.epochs import is_valid_epoch
from chatmart.operators.flatten import explode_reactions, flatten_messages
from chatmart.operators.joins import lookup_join
from chatmart.operators.messages import with_month
from chatmart.operators.responses import known_ids, scope_to_known, filter_successful
from chatmart.plans.directory import load_listing, merge_channels, merge_members
from chatmart.plans.history import HistoryMerge
from chatmart.schemas import MESSAGE_KEY, TableSpec, typed
from chatmart.scratch import checkpoint, stage
from chatmart.sources.dataset import Dataset
from chatmart.sources.landing import endpoint_pages
from chatmart.sources.routing import route_lines
from chatmart.sources.tables import Table, collect_month_keys
from chatmart.streaming.feeds import run_available_now, for_each_batch, read_file_stream
from chatmart.warehouse.store import Warehouse

_LATE_REACTION_KEY = (
    "channel_id",
    "author_id",
    "epoch_ts",
    "reaction_name",
    "member_id",
)
LATE_REACTIONS = TableSpec(
    "late_reactions",
    {**typed("string", *_LATE_REACTION_KEY), "stored_id": "bigint"},
    key=_LATE_REACTION_KEY,
    monthly=True,
)


def _merge_history(warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge history pages into messages and reactions, and extend the date dimension if it exists.

    The stream does not redeliver pages, so those for unknown channels are buffered in a pending table.
    They are merged by the first batch in which their channel is known, and only then removed.
    """
    pending_table = warehouse.table(schemas.WAITING_PAGES)
    pending_table.recover()
    known_channels = known_ids(warehouse.channels, "channel_id")
    ready_pages = lookup_join(
        pending_table.read(), known_channels, "channel_id", "left_semi"
    )
    # Stage the pages so that JSON input is parsed only once.
    pages = stage(batch.unionByName(ready_pages, allowMissingColumns=True))
    eligible_pages = filter_successful(pages).filter(
        f"channel_id != '{schemas.UNKNOWN}'"
    )
    pending_table.append_absent(
        lookup_join(eligible_pages, known_channels, "channel_id", "left_anti")
    )

    merge = HistoryMerge(warehouse, pages)
    if warehouse.has(schemas.DATES):
        warehouse.extend_calendar(merge.changes)
    merge.write()
    if not ready_pages.isEmpty():
        pending_table.replace(
            lookup_join(pending_table.read(), known_channels, "channel_id", "left_anti")
        )


def history_writer(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge a stream of history pages into messages and reactions."""
    return for_each_batch(pages, partial(_merge_history, warehouse))


def landed_history_writer(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge channels and then history from a stream of landed lines, regardless of arrival order."""

    def merge_batch(batch: DataFrame) -> None:
        channel_pages = stage(endpoint_pages(batch, schemas.CHANNEL_LIST))
        if not channel_pages.isEmpty():
            load_listing(warehouse, schemas.CHANNEL_LIST, channel_pages, merge_channels)
        _merge_history(warehouse, endpoint_pages(batch, schemas.HISTORY))

    return for_each_batch(lines, merge_batch)


def follow_landing(warehouse: Warehouse, landing_dir: str, checkpoint_dir: str) -> None:
    """Merge the wrapped channel and history lines added anywhere under `landing_dir` since the last run."""
    warehouse.require_initialised()
    lines = read_file_stream(warehouse.spark, landing_dir, schemas.LANDED_LINES)
    run_available_now(landed_history_writer(lines, warehouse), checkpoint_dir)


def message_writer(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge a stream of history pages into the message table only."""
    return for_each_batch(
        pages, lambda batch: HistoryMerge(warehouse, batch).write_messages()
    )


def member_writer(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge a stream of user-directory pages into the member table."""
    return for_each_batch(
        pages,
        lambda batch: load_listing(
            warehouse, schemas.MEMBER_LIST, batch, merge_members
        ),
    )


def routing_writer(lines: DataFrame, root: str) -> DataStreamWriter:
    """Parse a stream of landed lines into per-endpoint tables and quarantine invalid lines."""
    return for_each_batch(lines, partial(route_lines, root=root))


def late_reaction_writer(
    pages: DataFrame, stored: Dataset, late: Table
) -> DataStreamWriter:
    """Append each incoming reaction that is missing from `stored` to `late`, exactly once.

    The `stored` tables are not modified. Reactions are keyed by their message's natural key, so they
    are captured even if the message has no surrogate key yet.
    """

    def append_batch(batch: DataFrame) -> None:
        known_channel_pages = scope_to_known(
            filter_successful(batch), stored.channels, "channel_id"
        )
        messages = flatten_messages(known_channel_pages, ["reactions"]).filter(
            is_valid_epoch()
        )
        incoming = checkpoint(
            with_month(explode_reactions(messages, MESSAGE_KEY).distinct())
        )
        months = collect_month_keys(incoming)
        message_ids = stored.read(schemas.MESSAGES, months).selectExpr(
            *MESSAGE_KEY, "message_id AS stored_id"
        )
        existing = stored.read(schemas.REACTIONS, months).selectExpr(
            "message_id AS stored_id", "reaction_name", "member_id AS reactor_id"
        )
        missing = lookup_join(
            lookup_join(incoming, message_ids, MESSAGE_KEY),
            existing,
            existing.columns,
            "left_anti",
        )
        renamed = missing.withColumnRenamed("member_id", "author_id")
        late.append_absent(
            renamed.withColumnRenamed("reactor_id", "member_id"), late.read(months)
        )

    return for_each_batch(pages, append_batch)
