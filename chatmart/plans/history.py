"""Load messages and reactions.

Messages, reactions and the load log cannot be committed atomically, so they are written in that
order and both merges are idempotent. A load interrupted at any point can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart import schemas
from chatmart.audits.coverage import get_channel_watermarks
from chatmart.functions.epochs import Epoch, in_window, is_valid_epoch, months_between
from chatmart.operators import changes
from chatmart.operators.flatten import flatten_messages
from chatmart.operators.joins import mark_candidates
from chatmart.operators.messages import repair_text, with_month
from chatmart.operators.responses import scope_to_known, filter_successful
from chatmart.plans.failures import report_failures
from chatmart.plans.load_log import last_checkpoint, record_checkpoints
from chatmart.scratch import checkpoint
from chatmart.session import run_concurrently
from chatmart.warehouse.store import Warehouse


class HistoryMerge:
    """A planned merge of history pages into a warehouse, applied by calling `write`.

    Only successful pages from known channels are merged. Failed pages and message faults are reported
    on construction. `window` (oldest, latest) and `message_filter` optionally restrict the messages.
    Only partitions that could be affected are read, and only candidate matching rows are shuffled.

    `changes` holds one row per merged message, with its `action`. Inserted messages are assigned
    sequential ids after `last_stored_id`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        pages: DataFrame,
        window: tuple[Epoch, Epoch] | None = None,
        message_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.warehouse, self.pages = warehouse, pages
        warehouse.recover(schemas.MESSAGES, schemas.REACTIONS, schemas.LAST_MESSAGE_ID)
        filter_known_channels = partial(
            scope_to_known, dimension=warehouse.channels, key="channel_id"
        )
        valid_pages = filter_known_channels(filter_successful(pages))
        time_filter = in_window(*window) if window else is_valid_epoch()
        accepted, _ = repair_text(flatten_messages(valid_pages, ["text"]))
        # Faults and partition keys are small, so join them to channels later to avoid shuffling the pages.
        _, faults = repair_text(flatten_messages(filter_successful(pages), ["text"]))
        incoming = flatten_messages(filter_successful(pages), [])
        self._reacted = message_filter(
            flatten_messages(valid_pages, ["reactions"]).filter(time_filter)
        )

        self._messages = warehouse.table(schemas.MESSAGES)
        partition_col = F.expr(f"{self._messages.folder_number} AS folder")

        def detect_changes() -> DataFrame:
            if window:
                stored = self._messages.read(months_between(*window))
            else:
                partitions = (
                    filter_known_channels(
                        with_month(incoming)
                        .select("channel_id", partition_col)
                        .distinct()
                    )
                    .select("folder")
                    .distinct()
                )
                stored = self._messages.read_folders(
                    [row.folder for row in partitions.collect()]
                )
            stored = mark_candidates(
                stored.filter(time_filter),
                incoming.filter(time_filter),
                schemas.MESSAGE_KEY,
            )
            return changes.message_changes(
                message_filter(accepted.filter(time_filter)),
                stored.filter("is_candidate"),
            )

        numbered_changes, self.last_stored_id, self.any_page_failed, _ = (
            run_concurrently(
                warehouse.spark,
                detect_changes,
                warehouse.last_message_id,
                lambda: report_failures(warehouse, schemas.HISTORY, pages),
                lambda: warehouse.table(schemas.MESSAGE_FAULTS).append_absent(
                    filter_known_channels(faults)
                ),
            )
        )
        self.changes = changes.with_message_id(numbered_changes, self.last_stored_id)
        self._folders = (
            self.changes.groupBy("month_key", partition_col)
            .agg(
                F.expr("count_if(action = 'inserted') AS inserted"),
                F.expr("count_if(action != 'inserted' AND is_newer) AS overwritten"),
            )
            .collect()
        )

    @cached_property
    def new_reactions(self) -> DataFrame:
        """The reactions that this merge inserts."""
        stored = self.warehouse.read(
            schemas.REACTIONS, {row.month_key for row in self._folders}
        )
        return checkpoint(changes.new_reactions(self._reacted, self.changes, stored))

    def write_messages(self) -> None:
        """Rewrite partitions that contain updated rows, and append to those with only inserts."""
        if insert_count := sum(row.inserted for row in self._folders):
            self.warehouse.reserve_message_ids(self.last_stored_id + insert_count)
        partitions_to_rewrite = [row.folder for row in self._folders if row.overwritten]
        self._messages.merge(
            partial(changes.upsert_messages, changes=self.changes),
            partitions_to_rewrite,
        )

    def write_reactions(self) -> None:
        """Append the new reactions. The messages they reference must be written first."""
        self.warehouse.table(schemas.REACTIONS).append(self.new_reactions)

    def write(self) -> None:
        run_concurrently(
            self.warehouse.spark, self.write_messages, lambda: self.new_reactions
        )
        self.write_reactions()


class IncrementalLoad(HistoryMerge):
    """A merge of every channel's history from the last checkpoint up to `latest`.

    `latest` is the time up to which the landed data is complete. `lookback` starts the window that
    many seconds earlier, to pick up late edits and reactions.
    """

    def __init__(
        self, warehouse: Warehouse, pages: DataFrame, latest: Epoch, lookback: int = 0
    ):
        self.logged = last_checkpoint(warehouse.load_log)
        self.latest = latest
        super().__init__(warehouse, pages, (self.logged - lookback, latest))

    def write_checkpoint(self) -> None:
        """Record the upper bound unless a page failed, in which case the next load retries the window."""
        if not self.any_page_failed:
            record_checkpoints(self.warehouse, self.latest)

    def write(self) -> None:
        super().write()
        self.write_checkpoint()


class StrictLoad(IncrementalLoad):
    """An incremental load whose checkpoint stops at the earliest gap in any known channel's pages.

    All landed data is still merged. The next load starts at the gap, so late-arriving pages and
    pages refetched after a failure are never skipped.
    """

    @cached_property
    def coverage(self) -> DataFrame:
        """The `complete_to` watermark of each known channel."""
        return checkpoint(
            get_channel_watermarks(
                self.pages, self.warehouse.channels, self.logged, self.latest
            )
        )

    def write_checkpoint(self) -> None:
        """Report incomplete channels, and record the minimum channel watermark if it has advanced."""
        incomplete = self.coverage.filter(F.col("complete_to") < self.latest)
        self.warehouse.table(schemas.INCOMPLETE_CHANNELS).replace(incomplete)
        min_watermark = self.coverage.agg(F.min("complete_to")).first()[0]
        if min_watermark is not None and min_watermark > self.logged:
            record_checkpoints(self.warehouse, min_watermark)


def load_incremental(
    warehouse: Warehouse, pages: DataFrame, latest: Epoch, lookback: int = 0
) -> IncrementalLoad:
    """Plan and write an incremental load."""
    load = IncrementalLoad(warehouse, pages, latest, lookback)
    load.write()
    return load


def discard_history(warehouse: Warehouse) -> None:
    """Truncate the load log, then reactions and messages, so that the next load is a full reload."""
    warehouse.record_reset()
    for spec in (schemas.LOAD_LOG, schemas.REACTIONS, schemas.MESSAGES):
        warehouse.table(spec).clear()


def reprocess(warehouse: Warehouse, pages: DataFrame, latest: Epoch) -> IncrementalLoad:
    """Rebuild messages and reactions using only the landed pages."""
    discard_history(warehouse)
    return load_incremental(warehouse, pages, latest)
