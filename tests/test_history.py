"""Tests for batch and streaming history loads, using synthetic messages."""

import json
import shutil
from collections import Counter
from functools import partial
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chatmart import schemas
from chatmart.operators import changes
from chatmart.operators.flatten import flatten_messages
from chatmart.operators.messages import repair_text, with_month
from chatmart.plans import catch_up, history
from chatmart.plans.load_log import last_checkpoint
from chatmart.sources.dataset import Dataset
from chatmart.sources.landing import write_landing_lines
from chatmart.sources.tables import Table
from chatmart.streaming import loads, summaries
from chatmart.streaming.feeds import backfill, run_available_now, read_file_stream
from chatmart.warehouse.queries import write_monthly_tables
from chatmart.warehouse.store import Warehouse
from chatmart.warehouse.working_copy import WorkingCopy
from tests.support import (
    multiset,
    data_files,
    make_df,
    item,
    make_page,
    collect_rows,
    write_dataset,
)

JANUARY = "1452000000.1"
FEBRUARY = "1455000000.1"
MARCH = "1458000000.1"
AUGUST = "1470200000"
CHECKPOINT, LATEST = 1_454_000_000, 1_480_000_000
PAGES = [
    make_page(
        1,
        1,
        channel_id="C1",
        messages=[item(MARCH, text="one", eyes=["U2"]), item("junk")],
    ),
    make_page(
        2, 1, channel_id="C9", messages=[item(MARCH, text="in an unknown channel")]
    ),
    make_page(
        3,
        2,
        channel_id="C1",
        messages=[item(AUGUST, None, "nul\0"), item(MARCH, text="two")],
    ),
    make_page(
        4,
        3,
        channel_id="C1",
        messages=[item(FEBRUARY, text="edited", tada=["U2", None])],
    ),
    make_page(5, 3, channel_id="C1", messages=[item(JANUARY, text="edited late")]),
]
FAILED_PAGE = make_page(6, 2, ok=False, error="ratelimited", channel_id="C1")
TABLES = (schemas.MESSAGES, schemas.REACTIONS, schemas.CHANNELS, schemas.LOAD_LOG)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> Dataset:
    folder = write_dataset(
        tmp_path_factory.mktemp("stored"),
        channels=[("C1",)],
        messages=[(5, "C1", "U1", JANUARY, "old"), (7, "C1", "U1", FEBRUARY, "old")],
        reactions=[(7, "tada", "U2"), (9, "orphan", "U2")],
        load_log=[(1, CHECKPOINT + 5_000_000), (2, CHECKPOINT)],
    )
    return Dataset(spark, folder)


@pytest.fixture(scope="module")
def new_warehouse(spark, stored, tmp_path_factory):
    template = tmp_path_factory.mktemp("template")
    Warehouse(spark, str(template)).import_tables(stored, TABLES)
    return lambda: Warehouse(
        spark, str(shutil.copytree(template, tmp_path_factory.mktemp("copy") / "root"))
    )


@pytest.fixture(scope="module")
def unbroken(spark, new_warehouse) -> tuple:
    """Return the baseline table contents and load log after one uninterrupted load of ``PAGES``."""
    warehouse = new_warehouse()
    history.load_incremental(warehouse, make_pages_df(spark, *PAGES), LATEST)
    return collect_history(warehouse), runs(warehouse)


def make_pages_df(spark, *pages):
    return make_df(spark, schemas.HISTORY.pages, pages)


def collect_history(warehouse: Warehouse) -> tuple[Counter, Counter]:
    return collect_rows(warehouse.messages), collect_rows(warehouse.reactions)


def runs(warehouse: Warehouse) -> Counter:
    return collect_rows(warehouse.load_log, "run_id", "high_water")


def test_load_rewrites_only_affected_partitions_and_is_idempotent(spark, new_warehouse):
    warehouse = new_warehouse()
    table = warehouse.table(schemas.MESSAGES)
    january_files = data_files(Path(table.path, "month_key=201601"))

    history.load_incremental(warehouse, make_pages_df(spark, *PAGES), LATEST)
    assert collect_rows(table.read(), "message_id", "text") == multiset(
        (5, "old"), (7, "edited"), (10, "two"), (11, "Unknown")
    )
    assert collect_rows(warehouse.reactions) == multiset(
        (7, "tada", "U2", 201602),
        (7, "tada", "", 201602),
        (10, "eyes", "U2", 201603),
        (9, "orphan", "U2", 0),
    )
    assert january_files and january_files <= data_files(table.path)
    assert last_checkpoint(warehouse.load_log) == LATEST

    rows_before = collect_history(warehouse)
    files_before = data_files(table.path)
    history.load_incremental(
        warehouse, make_pages_df(spark, *PAGES), LATEST, lookback=LATEST - CHECKPOINT
    )
    assert (collect_history(warehouse), data_files(table.path)) == (
        rows_before,
        files_before,
    )
    assert collect_rows(
        warehouse.read(schemas.MESSAGE_FAULTS), "fetch_seq", "problem"
    ) == multiset((1, "bad_timestamp"), (3, "bad_text"))


@pytest.mark.parametrize("reactions_written", [False, True])
def test_retried_load_matches_uninterrupted_load(
    spark, new_warehouse, unbroken, reactions_written
):
    warehouse = new_warehouse()
    pages = make_pages_df(spark, *PAGES)
    first_attempt = history.IncrementalLoad(warehouse, pages, LATEST)
    first_attempt.write_messages()
    if reactions_written:
        first_attempt.write_reactions()
    assert last_checkpoint(warehouse.load_log) == CHECKPOINT

    history.load_incremental(warehouse, pages, LATEST)
    assert (collect_history(warehouse), runs(warehouse)) == unbroken


def test_subsequent_load_prunes_unaffected_partitions(spark, new_warehouse):
    warehouse = new_warehouse()
    history.load_incremental(warehouse, make_pages_df(spark, PAGES[0]), 1_460_000_000)
    # Add corrupt files so that any read of these partitions fails.
    for spec, subdirs in ((schemas.MESSAGES, ["bucket=0"]), (schemas.REACTIONS, [])):
        Path(
            warehouse.table(spec).path, "month_key=201602", *subdirs, "broken.parquet"
        ).write_text("broken")

    history.load_incremental(warehouse, make_pages_df(spark, PAGES[2]), LATEST)
    assert collect_rows(
        warehouse.read(schemas.MESSAGES, [201603, 201608]), "message_id"
    ) == multiset((10,), (11,))


def test_refetching_one_channel_over_all_months_leaves_most_files_untouched(
    spark, tmp_path
):
    channels = [f"C{n}" for n in range(40)]
    timestamps = (JANUARY, FEBRUARY, MARCH)
    messages = [
        (n, channel, "U1", ts, "old")
        for n, (channel, ts) in enumerate(product(channels, timestamps))
    ]
    source = Dataset(
        spark,
        write_dataset(
            tmp_path / "source", messages=messages, channels=list(zip(channels))
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.import_tables(source, TABLES, channel_buckets=8)
    files_before = data_files(warehouse.table(schemas.MESSAGES).path)

    refetched = make_page(
        1, channel_id="C7", messages=[item(ts, text="new") for ts in timestamps]
    )
    history.HistoryMerge(warehouse, make_pages_df(spark, refetched)).write()
    assert collect_rows(warehouse.messages, "message_id", "text") == multiset(
        *((n, "new" if channel == "C7" else "old") for n, channel, *_ in messages)
    )
    assert (len(files_before), len(files_before - data_files(warehouse.root))) == (
        24,
        3,
    )


def test_merge_shuffles_only_stored_messages_that_may_change(
    spark, tmp_path, monkeypatch
):
    messages = [(n, "C1", f"U{n}", JANUARY, "old") for n in range(500)]
    source = Dataset(
        spark, write_dataset(tmp_path / "source", messages=messages, channels=[("C1",)])
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.import_tables(source, TABLES)
    shuffled_counts = []
    original_changes = changes.message_changes
    original_arrange = Table._arrange

    def record_count(df):
        shuffled_counts.append(df.count())
        return df

    monkeypatch.setattr(
        changes,
        "message_changes",
        lambda incoming, df: original_changes(incoming, record_count(df)),
    )
    monkeypatch.setattr(
        Table, "_arrange", lambda table, df: original_arrange(table, record_count(df))
    )
    edit = make_page(1, channel_id="C1", messages=[item(JANUARY, "U7", "new")])
    history.HistoryMerge(warehouse, make_pages_df(spark, edit)).write_messages()

    assert shuffled_counts == [1, 1]
    assert collect_rows(warehouse.messages, "message_id", "text") == multiset(
        *((n, "new" if n == 7 else "old") for n in range(500))
    )


def test_merge_compacts_partition_with_many_small_files(spark, new_warehouse):
    warehouse = new_warehouse()
    table = warehouse.table(schemas.MESSAGES)
    for n in range(20, 25):
        table.append(
            with_month(
                make_df(spark, schemas.MESSAGES, [(n, "C1", f"U{n}", JANUARY, "added")])
            )
        )

    history.HistoryMerge(warehouse, make_pages_df(spark, PAGES[4])).write_messages()
    assert len(data_files(Path(table.path, "month_key=201601"))) == 1
    assert collect_rows(table.read([201601]), "text") == {
        ("edited late",): 1,
        ("added",): 5,
    }


def test_strict_load_advances_checkpoint_only_after_missing_page_arrives(
    spark, new_warehouse
):
    warehouse = new_warehouse()
    request_params = {"channel_id": "C1", "oldest": str(CHECKPOINT)}
    first_page = make_page(
        1, **request_params, latest=str(LATEST), has_more=True, messages=[item(AUGUST)]
    )
    next_page = make_page(2, **request_params, latest=AUGUST, messages=[item(MARCH)])

    history.StrictLoad(
        warehouse, make_pages_df(spark, first_page, FAILED_PAGE), LATEST
    ).write()
    assert (warehouse.messages.count(), len(runs(warehouse))) == (3, 2)
    assert collect_rows(warehouse.read(schemas.INCOMPLETE_CHANNELS)) == multiset(
        ("C1", CHECKPOINT)
    )

    history.StrictLoad(
        warehouse, make_pages_df(spark, first_page, FAILED_PAGE, next_page), LATEST
    ).write()
    assert (warehouse.messages.count(), last_checkpoint(warehouse.load_log)) == (
        4,
        LATEST,
    )
    assert warehouse.read(schemas.INCOMPLETE_CHANNELS).isEmpty()


def test_working_copy_load_matches_warehouse_load_and_preserves_source(
    spark, stored, unbroken
):
    working_copy = WorkingCopy(stored)
    source_files = data_files(stored.root)
    history.load_incremental(working_copy, make_pages_df(spark, *PAGES), LATEST)

    warehouse = Warehouse(spark, working_copy.root)
    assert (collect_history(warehouse), runs(warehouse)) == unbroken
    assert data_files(stored.root) == source_files


def test_catch_up_matches_loading_exports_sequentially(spark, new_warehouse):
    batched = new_warehouse()
    sequential = new_warehouse()
    pages = make_pages_df(spark, *PAGES, FAILED_PAGE)

    for export in sorted(catch_up.load_exports(batched, pages).collect()):
        assert last_checkpoint(sequential.load_log) == export.oldest
        history.load_incremental(
            sequential, pages.filter(f"export_id = {export.export_id}"), export.latest
        )
        assert sequential.messages.count() == export.messages_after

    assert (collect_history(batched), runs(batched)) == (
        collect_history(sequential),
        runs(sequential),
    )
    assert len(runs(batched)) == 4


def test_overwriting_one_month_preserves_other_partitions(spark, stored, tmp_path):
    totals = collect_rows(write_monthly_tables(spark, stored.root, str(tmp_path)))
    files_before = data_files(tmp_path)

    assert (
        collect_rows(write_monthly_tables(spark, stored.root, str(tmp_path), [201602]))
        == totals
    )
    assert {file.parent.name for file in files_before - data_files(tmp_path)} == {
        "month_key=201602"
    }


def test_repair_text_uses_custom_validation_rule(spark):
    messages = flatten_messages(make_pages_df(spark, PAGES[2], PAGES[3]))
    repaired, faults = repair_text(messages, is_valid=messages.text != "two")
    assert collect_rows(repaired, "text") == multiset(
        ("nul\0",), ("Unknown",), ("edited",)
    )
    assert collect_rows(faults, "fetch_seq", "item_index") == multiset((3, 1))


def deliver(spark, folder: Path, make_writer, spec, rows) -> None:
    make_df(spark, spec, rows).write.parquet(str(folder / "inbox"), mode="append")
    run_available_now(
        make_writer(read_file_stream(spark, str(folder / "inbox"), spec)),
        str(folder / "checkpoint"),
    )


def test_out_of_order_page_does_not_overwrite_newer_edits(
    spark, new_warehouse, tmp_path
):
    warehouse = new_warehouse()
    for batch in (PAGES[2:], PAGES[:3]):
        writer = partial(loads.history_writer, warehouse=warehouse)
        deliver(spark, tmp_path, writer, schemas.HISTORY.pages, batch)

    assert collect_rows(warehouse.messages, "text", "fetch_seq") == multiset(
        ("edited late", 5), ("edited", 4), ("two", 3), ("Unknown", 3)
    )
    assert warehouse.reactions.count() == 4


@pytest.mark.parametrize(
    "arrivals", [[("history", "channels")], [("history",), ("channels",)]], ids=str
)
def test_stream_loads_new_channel_messages_regardless_of_arrival_order(
    spark, new_warehouse, tmp_path, arrivals
):
    warehouse = new_warehouse()
    landing_dir = str(tmp_path / "inbox")
    lines = {
        "channels": (
            1,
            "channels",
            None,
            json.dumps({"ok": True, "channels": [{"id": "C9"}]}),
        ),
        "history": (
            2,
            "history",
            "C9",
            json.dumps({"ok": True, "messages": [item(MARCH, text="first!")]}),
        ),
    }
    for batch in arrivals:
        write_landing_lines(
            make_df(spark, schemas.LANDED_LINES, [lines[name] for name in batch]),
            landing_dir,
        )
        writer = loads.landed_history_writer(
            read_file_stream(spark, landing_dir, schemas.LANDED_LINES), warehouse
        )
        run_available_now(writer, str(tmp_path / "checkpoint"))

    assert collect_rows(
        warehouse.messages.filter("channel_id = 'C9'"), "text"
    ) == multiset(("first!",))
    assert warehouse.read(schemas.WAITING_PAGES).isEmpty()


def test_late_reactions_are_not_duplicated_after_checkpoint_loss(
    spark, stored, tmp_path
):
    late_reactions = Table(spark, str(tmp_path), loads.LATE_REACTIONS)
    writer = partial(loads.late_reaction_writer, stored=stored, late=late_reactions)
    for n_batches in (3, 1):
        backfill(make_pages_df(spark, *PAGES), schemas.HISTORY.pages, writer, n_batches)
        assert collect_rows(
            late_reactions.read(), "reaction_name", "member_id", "stored_id"
        ) == multiset(("eyes", "U2", None), ("tada", "", 7))


def test_summary_recovers_from_failure_between_writes(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "summary")
    writer = partial(summaries.CHANNEL_DAYS.writer, root=root)

    def fail(*_):
        raise InterruptedError

    deliver(spark, tmp_path, writer, schemas.HISTORY.pages, PAGES[:1])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace_months", fail)
        deliver(spark, tmp_path, writer, schemas.HISTORY.pages, PAGES[2:4])
    deliver(spark, tmp_path, writer, schemas.HISTORY.pages, PAGES[:1])

    daily_counts = summaries.CHANNEL_DAYS.read(spark, root).selectExpr(
        "month(day)", "messages"
    )
    assert collect_rows(daily_counts) == multiset((2, 1), (3, 1), (8, 1))


def test_late_message_merges_sessions_across_month_boundary(spark, tmp_path):
    root = str(tmp_path / "summary")
    month_end = 1_454_284_800
    writer = partial(summaries.MEMBER_SLOTS.writer, root=root)

    def ingest_and_get_session_sizes(*offsets: int) -> Counter:
        messages = [(offset, "C1", "U1", str(month_end + offset)) for offset in offsets]
        deliver(spark, tmp_path, writer, schemas.MESSAGES, messages)
        return collect_rows(summaries.member_sessions(spark, root), "messages")

    assert ingest_and_get_session_sizes(-1800, 1800, 3601) == multiset((1,), (1,), (1,))
    assert ingest_and_get_session_sizes(0) == multiset((3,), (1,))
