"""Queries that run a load on a working copy of a dataset's tables and return what was written.

The source dataset is never modified, so each query acts as a dry run of the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart import schemas
from chatmart.functions.epochs import (
    DAY,
    Epoch,
    epoch_bound,
    is_valid_epoch,
    with_epoch_keys,
)
from chatmart.operators import changes
from chatmart.operators.enrich import channel_names, conform_to_dimension
from chatmart.operators.flatten import flatten_messages
from chatmart.operators.joins import lookup_join
from chatmart.operators.messages import channel_totals, repair_text, with_reaction_count
from chatmart.operators.responses import deduplicate_responses, filter_successful
from chatmart.plans import catch_up, directory, history, load_log
from chatmart.plans.refresh import refresh_warehouse
from chatmart.schemas import MESSAGE_KEY, REACTION_KEY, UNKNOWN, Endpoint, TableSpec
from chatmart.scratch import create_scratch_dir
from chatmart.session import run_concurrently
from chatmart.sources.dataset import Dataset
from chatmart.sources.landing import write_landing_lines
from chatmart.sources.tables import Table, write_table
from chatmart.warehouse.store import Warehouse
from chatmart.warehouse.working_copy import WorkingCopy

# Default upper bounds of a load: 2016-07-28 for `landed_lines`, 2017-01-01 for `history_pages`.
LINES_COMPLETE_UNTIL = 1_469_664_000
PAGES_COMPLETE_UNTIL = 1_483_228_800

# Tables a dataset needs to be a valid warehouse. All other tables can start empty or be generated.
_REQUIRED_TABLES = (
    schemas.MEMBERS,
    schemas.CHANNELS,
    schemas.CHANNEL_MEMBERS,
    schemas.MESSAGES,
    schemas.REACTIONS,
    schemas.LOAD_LOG,
)


def _prepare_landing_dir(dataset: Dataset) -> str:
    landing_dir = create_scratch_dir(dataset.spark, "landing")
    write_landing_lines(dataset.landed_lines, landing_dir)
    return landing_dir


def _prepare_warehouse_and_landing(dataset: Dataset) -> tuple[Warehouse, str]:
    Warehouse(dataset.spark, dataset.root).require_initialised(_REQUIRED_TABLES)
    warehouse = WorkingCopy(dataset)
    landing_dir, _ = run_concurrently(
        dataset.spark,
        lambda: _prepare_landing_dir(dataset),
        lambda: warehouse.initialise(specs=warehouse.missing_tables()),
    )
    return warehouse, landing_dir


def _load_listing(
    dataset: Dataset, endpoint: Endpoint, step: directory.Step
) -> Warehouse:
    """Load one endpoint's pages. Groups and stars start empty, so they reflect only the loaded pages."""
    warehouse = WorkingCopy(dataset, _REQUIRED_TABLES)
    directory.load_listing(warehouse, endpoint, dataset.pages(endpoint), step)
    return warehouse


def _plan_incremental_load(
    dataset: Dataset, latest: Epoch, lookback: int = 0
) -> history.IncrementalLoad:
    return history.IncrementalLoad(
        WorkingCopy(dataset), dataset.pages(schemas.HISTORY), latest, lookback
    )


def _messages_with_reaction_counts(warehouse: Warehouse) -> DataFrame:
    return with_reaction_count(warehouse.messages, warehouse.reactions)


def warehouse_init_and_load(
    spark: SparkSession, data_dir: str, latest: Epoch = LINES_COMPLETE_UNTIL
) -> DataFrame:
    """Create a warehouse, load the landed export into it, and return row counts per table."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    refresh_warehouse(
        warehouse,
        _prepare_landing_dir(Dataset(spark, data_dir)),
        latest,
        initialise=True,
    )
    return warehouse.row_counts()


def warehouse_refresh(
    spark: SparkSession, data_dir: str, latest: Epoch = LINES_COMPLETE_UNTIL
) -> DataFrame:
    """Load the landed export incrementally from the last checkpoint, and return all messages."""
    warehouse, landing_dir = _prepare_warehouse_and_landing(Dataset(spark, data_dir))
    refresh_warehouse(warehouse, landing_dir, latest)
    reactions = warehouse.reactions.distinct()
    messages = with_reaction_count(warehouse.messages, reactions)
    messages = messages.selectExpr("*", "member_id AS author_id")
    return conform_to_dimension(messages, warehouse.members, "member_id").select(
        "channel_id", "author_id", "epoch_ts", "member_id", "text", "reactions"
    )


def warehouse_reprocess(
    spark: SparkSession, data_dir: str, latest: Epoch = LINES_COMPLETE_UNTIL
) -> DataFrame:
    """Discard the stored history, reload it from the landed export, and return totals per channel."""
    warehouse, landing_dir = _prepare_warehouse_and_landing(Dataset(spark, data_dir))
    refresh_warehouse(
        warehouse, landing_dir, latest, reprocess=True, allow_empty_history=True
    )
    totals = (
        _messages_with_reaction_counts(warehouse)
        .groupBy("channel_id")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT nullif(member_id, '')) AS authors"),
            F.expr("sum(reactions) AS reactions"),
        )
    )
    channels = channel_names(warehouse.channels).filter(f"channel_id != '{UNKNOWN}'")
    return channels.join(totals, "channel_id", "left").fillna(0)


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed user directory and return the member table."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_listing(dataset, schemas.MEMBER_LIST, directory.merge_members)
    return warehouse.members.drop("fetch_seq")


def load_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed channel directory and return the channel table."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_listing(dataset, schemas.CHANNEL_LIST, directory.merge_channels)
    return warehouse.channels.drop("fetch_seq")


def load_channel_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite memberships from the latest complete channel listing and return them."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_listing(
        dataset, schemas.CHANNEL_LIST, directory.replace_channel_members
    )
    return warehouse.channel_members


def load_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the user groups from the latest complete listing."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_listing(
        dataset, schemas.GROUP_LIST, directory.replace_user_groups
    )
    return warehouse.read(schemas.USER_GROUPS)


def load_group_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the bridge tables that link user groups to members and to default channels."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_listing(
        dataset, schemas.GROUP_LIST, directory.replace_user_groups
    )

    def read_links(spec: TableSpec, link_type: str) -> DataFrame:
        return warehouse.read(spec).selectExpr(
            "user_group_id",
            f"'{link_type}' AS link_type",
            f"{link_type}_id AS linked_id",
        )

    return read_links(schemas.GROUP_MEMBERS, "member").union(
        read_links(schemas.GROUP_CHANNELS, "channel")
    )


def load_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known member's starred channels and messages from their latest complete listing."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_listing(dataset, schemas.STAR_LIST, directory.replace_stars)
    return warehouse.read(schemas.STARS)


def refresh_stars_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stars after loading the latest export. Members with an incomplete fetch keep theirs."""
    dataset = Dataset(spark, data_dir)
    warehouse = WorkingCopy(dataset)
    endpoint = schemas.STAR_LIST
    directory.load_listing(
        warehouse, endpoint, dataset.pages(endpoint), directory.replace_stars_strictly
    )
    stars = lookup_join(
        warehouse.read(schemas.STARS),
        warehouse.read(schemas.INCOMPLETE_STARS),
        "member_id",
    )
    return stars.selectExpr(*schemas.STARS.columns, "status IS NOT NULL AS is_kept")


def load_messages_incremental(
    spark: SparkSession, data_dir: str, latest: Epoch = PAGES_COMPLETE_UNTIL
) -> DataFrame:
    """Return the message table after an incremental load, with each row's pre-load id, if any."""
    load = _plan_incremental_load(Dataset(spark, data_dir), latest)
    load.write_messages()
    load.write_checkpoint()
    return load.warehouse.messages.selectExpr(
        *MESSAGE_KEY,
        "text",
        f"IF(message_id <= {load.last_stored_id}, message_id, NULL) AS stored_id",
        "message_id",
    )


def load_reactions_incremental(
    spark: SparkSession, data_dir: str, latest: Epoch = PAGES_COMPLETE_UNTIL
) -> DataFrame:
    """Return the reactions after an incremental load, each with its message key and an `is_new` flag."""
    load = _plan_incremental_load(Dataset(spark, data_dir), latest)
    load.write()
    reactions = (
        load.warehouse.reactions.selectExpr(*REACTION_KEY, "false AS added")
        .union(load.new_reactions.selectExpr(*REACTION_KEY, "true"))
        .groupBy(*REACTION_KEY)
        .agg(F.expr("bool_or(added) AS is_new"))
    )
    messages = load.warehouse.messages.selectExpr(
        "message_id", "channel_id", "member_id AS author_id", "epoch_ts"
    )
    return lookup_join(reactions, messages, "message_id", "inner").select(
        "channel_id", "author_id", "epoch_ts", "reaction_name", "member_id", "is_new"
    )


def load_history_lookback(
    spark: SparkSession,
    data_dir: str,
    latest: Epoch = PAGES_COMPLETE_UNTIL,
    lookback: int = 30 * DAY,
) -> DataFrame:
    """Load with a lookback window to capture late edits and reactions, and return changes per message."""
    load = _plan_incremental_load(Dataset(spark, data_dir), latest, lookback)
    load.write()
    return with_reaction_count(load.changes, load.new_reactions).selectExpr(
        *MESSAGE_KEY, "text", "action", "reactions AS new_reactions"
    )


def load_history_strict(
    spark: SparkSession, data_dir: str, latest: Epoch = PAGES_COMPLETE_UNTIL
) -> DataFrame:
    """Load history, advance the checkpoint only up to the first gap, and return each channel's coverage."""
    dataset = Dataset(spark, data_dir)
    warehouse = WorkingCopy(dataset)
    load = history.StrictLoad(warehouse, dataset.pages(schemas.HISTORY), latest)
    load.write()
    counts = warehouse.messages.groupBy("channel_id").agg(
        F.expr("count(DISTINCT member_id, epoch_ts) AS found")
    )
    return load.coverage.join(counts, "channel_id", "left").select(
        "channel_id",
        F.expr("coalesce(found, 0) AS messages"),
        "complete_to",
        epoch_bound(load_log.last_checkpoint(warehouse.load_log)).alias("checkpoint"),
    )


def reprocess_history(
    spark: SparkSession, data_dir: str, latest: Epoch = PAGES_COMPLETE_UNTIL
) -> DataFrame:
    """Rebuild messages and reactions from all landed history, and return the messages."""
    dataset = Dataset(spark, data_dir)
    warehouse = WorkingCopy(dataset)
    history.reprocess(warehouse, dataset.pages(schemas.HISTORY), latest)
    messages = with_epoch_keys(_messages_with_reaction_counts(warehouse), "epoch_ts")
    return messages.select(*MESSAGE_KEY, "text", "date_key", "reactions")


def load_restart_after_stop(
    spark: SparkSession, data_dir: str, latest: Epoch = PAGES_COMPLETE_UNTIL
) -> DataFrame:
    """Simulate a load interrupted after writing messages, rerun it, and return totals per channel."""
    dataset = Dataset(spark, data_dir)
    root = create_scratch_dir(spark, "warehouse")
    pages = dataset.pages(schemas.HISTORY)
    interrupted = Warehouse(spark, root)
    interrupted.import_tables(
        dataset,
        [schemas.MESSAGES, schemas.REACTIONS, schemas.CHANNELS, schemas.LOAD_LOG],
    )
    history.IncrementalLoad(interrupted, pages, latest).write_messages()

    # The only state carried over from the first run is the files under `root`.
    restarted = Warehouse(spark, root)
    history.load_incremental(restarted, pages, latest)
    return channel_totals(restarted.messages, restarted.reactions)


def load_exports_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on all landed exports; only those without failures advance the checkpoint."""
    dataset = Dataset(spark, data_dir)
    return catch_up.load_exports(WorkingCopy(dataset), dataset.pages(schemas.HISTORY))


def assign_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed message's id, reusing stored ids and assigning new ones in arrival order."""
    dataset = Dataset(spark, data_dir)
    incoming = flatten_messages(
        filter_successful(dataset.pages(schemas.HISTORY)), content=()
    )
    numbered, last_id = run_concurrently(
        spark,
        lambda: changes.number_messages(
            incoming.filter(is_valid_epoch()), dataset.messages
        ),
        lambda: changes.get_max_message_id(dataset.messages, dataset.reactions),
    )
    ids = changes.with_message_id(numbered, last_id)
    return ids.selectExpr(*MESSAGE_KEY, "message_id", "stored_id IS NULL AS is_new")


def repair_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted messages and message faults to separate tables, and return the faults."""
    dataset = Dataset(spark, data_dir)
    pages = filter_successful(dataset.pages(schemas.HISTORY))
    accepted, _ = repair_text(flatten_messages(deduplicate_responses(pages)))
    _, faults = repair_text(flatten_messages(pages, content=["text"]))
    report_table = Table(
        spark, create_scratch_dir(spark, "faults"), schemas.MESSAGE_FAULTS
    )
    run_concurrently(
        spark,
        lambda: write_table(
            accepted, create_scratch_dir(spark, "accepted-messages"), "append"
        ),
        lambda: report_table.append_absent(faults),
    )
    return report_table.read()


def fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next run's requests: history since the last checkpoint and each known member's stars."""
    dataset = Dataset(spark, data_dir)
    return load_log.build_fetch_worklist(
        dataset.channels, dataset.members, dataset.load_log
    )
