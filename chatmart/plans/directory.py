"""Load steps for the listing endpoints: members, channels, user groups and stars.

Members and channels are upserted. The other tables are full snapshots in which a missing row means
a deletion, so they can only be overwritten from a listing with no failed pages.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart import schemas
from chatmart.operators import flatten, merge, responses
from chatmart.operators.joins import lookup_join
from chatmart.plans.failures import report_failures
from chatmart.schemas import Endpoint
from chatmart.scratch import checkpoint
from chatmart.session import run_concurrently
from chatmart.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

Step = Callable[[Warehouse, DataFrame], None]


def merge_members(warehouse: Warehouse, pages: DataFrame) -> None:
    """Upsert the listed users into the member table, preserving its `Unknown` row."""
    members = warehouse.table(schemas.MEMBERS)
    members.recover()
    updates = flatten.flatten_members(responses.filter_successful(pages))
    members.replace(merge.upsert_members(members.read(), updates))


def merge_channels(warehouse: Warehouse, pages: DataFrame) -> None:
    """Upsert the listed channels into the channel table, preserving its `Unknown` row."""
    channels = warehouse.table(schemas.CHANNELS)
    channels.recover()
    updates = flatten.flatten_channels(responses.filter_successful(pages))
    channels.replace(merge.upsert_channels(channels.read(), updates))


def _get_latest_snapshot(pages: DataFrame, endpoint: Endpoint) -> DataFrame | None:
    export_id = responses.latest_complete_export_id(pages)
    if export_id is None:
        logger.warning(
            "No listing of %s is complete; the old snapshot stays", endpoint.name
        )
        return None
    return responses.deduplicate_responses(responses.filter_by_export(pages, export_id))


def replace_channel_members(warehouse: Warehouse, pages: DataFrame) -> None:
    """Overwrite channel memberships from the latest complete channel listing, if any."""
    snapshot = _get_latest_snapshot(pages, schemas.CHANNEL_LIST)
    if snapshot is not None:
        warehouse.table(schemas.CHANNEL_MEMBERS).replace(
            flatten.explode_channel_members(snapshot)
        )


def replace_user_groups(warehouse: Warehouse, pages: DataFrame) -> None:
    """Overwrite user groups and both bridge tables from the latest complete listing, if any."""
    snapshot = _get_latest_snapshot(pages, schemas.GROUP_LIST)
    if snapshot is None:
        return
    records = flatten.flatten_user_groups(snapshot).drop("member_ids", "channel_ids")
    groups = merge.latest_per_key(
        records.filter("user_group_id IS NOT NULL"), ["user_group_id"]
    )
    outputs = (
        (schemas.USER_GROUPS, groups),
        (schemas.GROUP_MEMBERS, flatten.explode_group_members(snapshot)),
        (schemas.GROUP_CHANNELS, flatten.explode_group_channels(snapshot)),
    )
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.table(spec).replace, df) for spec, df in outputs),
    )


def replace_stars(warehouse: Warehouse, pages: DataFrame) -> None:
    """Replace each known member's stars from their latest listing with no failed pages.

    Members without such a listing keep their existing stars and do not block other members. A failed
    page with a null `member_id` could belong to any member, so in that case stored stars are only
    replaced by a listing that has at least its expected page count.
    """
    warehouse.recover(schemas.STARS)
    stored = warehouse.read(schemas.STARS)
    if not responses.failed(pages).filter("member_id IS NULL").isEmpty():
        listings = pages.groupBy("member_id", "export_id")
        completeness = listings.agg(
            F.expr(
                "count(DISTINCT coalesce(page_no, fetch_seq)) >= max(paging.pages) AS whole"
            )
        )
        incomplete = completeness.filter("whole IS NOT TRUE").join(
            stored.select("member_id").distinct(), "member_id"
        )
        pages = lookup_join(pages, incomplete, ["member_id", "export_id"], "left_anti")
    exports = responses.latest_complete_export_per_key(pages, "member_id")
    exports = responses.scope_to_known(exports, warehouse.members, "member_id")
    _write_stars(warehouse, stored, pages, exports)


def replace_stars_strictly(warehouse: Warehouse, pages: DataFrame) -> None:
    """Replace stars for known members whose numbered pages are all present in the latest export.

    Other known members keep their stars, and `incomplete_stars` records their fetch status as
    `failed`, `incomplete` or `never_landed`. Stars of members missing from the warehouse are dropped.
    """
    warehouse.recover(schemas.STARS)
    latest_pages = responses.filter_by_export(
        pages, pages.agg(F.max("export_id")).first()[0]
    )
    expected_counts = latest_pages.groupBy("member_id").agg(
        F.expr("greatest(max(paging.pages), 1) AS last_page")
    )
    fetch_stats = (
        lookup_join(latest_pages, expected_counts, "member_id")
        .groupBy("member_id", "last_page")
        .agg(
            F.expr("bool_and(ok IS TRUE) AS all_good"),
            F.expr(
                "count(DISTINCT IF(page_no BETWEEN 1 AND last_page, page_no, NULL)) AS landed"
            ),
        )
    )
    status = """CASE WHEN all_good IS NULL THEN 'never_landed' WHEN NOT all_good THEN 'failed'
                     WHEN landed < last_page THEN 'incomplete' END AS status"""
    member_ids = responses.known_ids(warehouse.members, "member_id")
    outcomes = checkpoint(
        member_ids.join(fetch_stats, "member_id", "left").selectExpr(
            "member_id", status
        )
    )
    warehouse.table(schemas.INCOMPLETE_STARS).replace(
        outcomes.filter("status IS NOT NULL")
    )
    stored = responses.scope_to_known(
        warehouse.read(schemas.STARS), warehouse.members, "member_id"
    )
    _write_stars(
        warehouse,
        stored,
        latest_pages,
        outcomes.filter("status IS NULL").select("member_id"),
    )


def _write_stars(
    warehouse: Warehouse, stored: DataFrame, pages: DataFrame, listings: DataFrame
) -> None:
    """Write stars from the pages matching `listings`, retaining the stored stars of all other members."""
    retained = lookup_join(
        stored, listings.select("member_id"), "member_id", "left_anti"
    )
    incoming = flatten.flatten_stars(
        responses.deduplicate_responses(
            lookup_join(pages, listings, listings.columns, "left_semi")
        )
    )
    warehouse.table(schemas.STARS).replace(
        retained.unionByName(incoming.select(*retained.columns))
    )


def load_listing(
    warehouse: Warehouse, endpoint: Endpoint, pages: DataFrame, *steps: Step
) -> None:
    """Run the given load steps on an endpoint's pages and report failed pages concurrently."""
    run_concurrently(
        warehouse.spark,
        partial(report_failures, warehouse, endpoint, pages),
        *(partial(step, warehouse, pages) for step in steps),
    )
