"""End-to-end job that refreshes a warehouse from one landed export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from chatmart.functions.calendar import DEFAULT_FISCAL_OFFSET
from chatmart.functions.epochs import Epoch
from chatmart.operators.responses import filter_successful
from chatmart.plans import directory
from chatmart.plans.history import IncrementalLoad, StrictLoad, discard_history
from chatmart.schemas import (
    CHANNEL_LIST,
    ENDPOINTS,
    GROUP_LIST,
    HISTORY,
    MEMBER_LIST,
    STAR_LIST,
    WAREHOUSE_TABLES,
    Endpoint,
)
from chatmart.scratch import stage
from chatmart.session import run_concurrently
from chatmart.sources.landing import read_pages
from chatmart.warehouse.store import DEFAULT_CHANNEL_BUCKETS, Warehouse, WarehouseError
from chatmart.warehouse.views import register_views


def refresh_warehouse(
    warehouse: Warehouse,
    landing_dir: str,
    latest: Epoch,
    *,
    initialise: bool = False,
    reprocess: bool = False,
    allow_empty_history: bool = False,
    strict: bool = False,
    lookback: int = 0,
    extend_calendar: bool = False,
    fiscal_offset: int = DEFAULT_FISCAL_OFFSET,
    channel_buckets: int = DEFAULT_CHANNEL_BUCKETS,
) -> IncrementalLoad:
    """Load members, channels, groups and stars, then history up to `latest`, then write the checkpoint.

    `initialise` first creates the warehouse with the given `fiscal_offset` and `channel_buckets`,
    overwriting any existing one, and registers its views after the load.
    `reprocess` keeps members and channels but fully reloads history. It requires
    `allow_empty_history` if there are no successful history pages.
    `strict` advances the checkpoint and replaces stars only where all pages have landed.
    `extend_calendar` adds the calendar years needed to cover the loaded messages.
    """
    spark = warehouse.spark
    if not initialise:
        warehouse.require_initialised()
        warehouse.recover(*WAREHOUSE_TABLES)

    # Every step reads its pages more than once, so parse and stage the JSON up front. This also
    # fails fast on an unreadable landing directory, before anything is overwritten.
    def stage_pages(endpoint: Endpoint) -> tuple[Endpoint, DataFrame]:
        return endpoint, stage(read_pages(spark, landing_dir, endpoint))

    pages = dict(
        run_concurrently(
            spark, *(partial(stage_pages, endpoint) for endpoint in ENDPOINTS)
        )
    )
    loaders = {
        e: partial(directory.load_listing, warehouse, e, pages[e]) for e in ENDPOINTS
    }
    if (
        reprocess
        and not allow_empty_history
        and filter_successful(pages[HISTORY]).isEmpty()
    ):
        raise WarehouseError(
            f"{landing_dir} holds no history to reprocess from; nothing was changed"
        )
    if initialise:
        warehouse.initialise(
            fiscal_offset=fiscal_offset, overwrite=True, channel_buckets=channel_buckets
        )

    def load_members_and_stars() -> None:
        loaders[MEMBER_LIST](directory.merge_members)
        loaders[STAR_LIST](
            directory.replace_stars_strictly if strict else directory.replace_stars
        )

    def load_channels_and_plan_history() -> IncrementalLoad:
        loaders[CHANNEL_LIST](
            directory.merge_channels, directory.replace_channel_members
        )
        if reprocess:
            discard_history(warehouse)
        return (StrictLoad if strict else IncrementalLoad)(
            warehouse, pages[HISTORY], latest, lookback
        )

    history_load, _, _ = run_concurrently(
        spark,
        load_channels_and_plan_history,
        load_members_and_stars,
        partial(loaders[GROUP_LIST], directory.replace_user_groups),
    )
    if extend_calendar:
        warehouse.extend_calendar(history_load.changes)
    history_load.write()
    if initialise:
        register_views(warehouse)
    return history_load
