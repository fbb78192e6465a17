"""Catch-up load of multiple exports that landed since the last load.

Each export gets its own window, as if the exports were loaded sequentially. The merge is
order-independent, so all windows are merged in one pass and no month is rewritten twice.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.epochs import epoch_of, in_window
from chatmart.plans.history import HistoryMerge
from chatmart.plans.load_log import last_checkpoint, record_checkpoints
from chatmart.session import run_concurrently
from chatmart.sources.tables import create_literal_df
from chatmart.warehouse.store import Warehouse

_WINDOW = {
    "export_id": "bigint",
    "oldest": "decimal(20,6)",
    "latest": "decimal(20,6)",
    "failed_pages": "bigint",
}
_OUTCOME = {**_WINDOW, "checkpoint_written": "boolean", "messages_after": "bigint"}


class ExportWindow(NamedTuple):
    """The time range loaded from one export, ending at the time of its first request."""

    export_id: int
    oldest: Decimal
    latest: Decimal
    failed_pages: int


def export_windows(pages: DataFrame, checkpoint: Decimal) -> list[ExportWindow]:
    """Return one window per export, oldest first. Only exports without failures advance the checkpoint."""
    exports = (
        pages.groupBy("export_id")
        .agg(
            epoch_of("min(fetched_at)"),
            F.expr("count(DISTINCT IF(ok, NULL, fetch_seq))"),
        )
        .collect()
    )
    windows = []
    for export_id, latest, failed_pages in sorted(exports):
        if latest is None:
            raise ValueError(
                f"export {export_id} has no `fetched_at`, so its window is unknown"
            )
        windows.append(ExportWindow(export_id, checkpoint, latest, failed_pages))
        if not failed_pages:
            checkpoint = latest
    return windows


def load_exports(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Load every export in `pages` and return each export's window and resulting message count."""
    spark = warehouse.spark
    windows, message_count = run_concurrently(
        spark,
        lambda: export_windows(pages, last_checkpoint(warehouse.load_log)),
        warehouse.messages.count,
    )
    bounds = F.broadcast(create_literal_df(spark, _WINDOW, windows))

    def filter_to_export_window(messages: DataFrame) -> DataFrame:
        return messages.join(bounds, "export_id").filter(
            in_window(F.col("oldest"), F.col("latest"))
        )

    oldest = min((window.oldest for window in windows), default=0)
    latest = max((window.latest for window in windows), default=0)
    merge = HistoryMerge(warehouse, pages, (oldest, latest), filter_to_export_window)
    merge.write()
    insert_counts = (
        merge.changes.filter("action = 'inserted'").groupBy("first_export").count()
    )
    checkpoints = [window.latest for window in windows if not window.failed_pages]
    inserted_by_export, _ = run_concurrently(
        spark,
        lambda: dict(insert_counts.collect()),
        lambda: record_checkpoints(warehouse, *checkpoints),
    )

    outcomes = []
    for window in windows:
        message_count += inserted_by_export.get(window.export_id, 0)
        outcomes.append((*window, not window.failed_pages, message_count))
    return create_literal_df(spark, _OUTCOME, outcomes)
