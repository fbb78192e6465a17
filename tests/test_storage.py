"""Tests for landing reads and writes, table storage and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from chatmart import schemas
from chatmart.operators.flatten import flatten_channels
from chatmart.plans.failures import report_failures
from chatmart.schemas import TableSpec
from chatmart.scratch import (
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
    stage_result,
)
from chatmart.session import run_concurrently
from chatmart.sources.landing import (
    validate_lines,
    endpoint_pages,
    write_landing_lines,
    read_lines,
    read_pages,
)
from chatmart.sources.routing import read_valid_pages, route_lines
from chatmart.sources.tables import Table, write_table
from chatmart.warehouse.store import Warehouse
from tests.support import multiset, data_files, make_df, collect_rows

NOTES = TableSpec("notes", {"id": "int", "text": "string"}, key=("id",))
MONTHLY_NOTES = TableSpec("notes", NOTES.columns, key=("id",), monthly=True)
MONTHLY_SCHEMA = "id int, text string, month_key int"


def test_validation_classifies_response_bodies(spark):
    # Synthetic response bodies, most of them intentionally malformed.
    unreadable = [
        None,
        "",
        "null",
        "[]",
        '{"ok":true',
        '{"ok":true}{}',
        '{"ok":true},{}',
    ]
    unreadable += [
        '{"ok":true,"a":NaN}',
        '{"ok":true,"a":[1,]}',
        '{"ok":true}]',
        '{"error":"x"',
    ]
    unreadable += [
        '{"ok":true}],"x":[1',
        '{"ok":true}],"closed":true} junk',
        '{"ok":true},{"ok":1}]} x',
    ]
    expected = multiset(
        (' {"ok":true,"members":7} ', True, None, None),
        ('{"ok":false,"error":"ratelimited"}', False, "ratelimited", "not_ok"),
        ('{"ok":"true","error":{"code":1}}', False, None, "not_ok"),
        ('{"OK":true}', False, None, "not_ok"),
        *((body, None, None, "unreadable") for body in unreadable),
    )
    assert (
        collect_rows(
            validate_lines(make_df(spark, "body string", [row[:1] for row in expected]))
        )
        == expected
    )

    lines = make_df(
        spark,
        schemas.LANDED_LINES,
        [(n, "members", None, row[0]) for n, row in enumerate(expected)],
    )
    assert collect_rows(
        endpoint_pages(lines, schemas.MEMBER_LIST), "fetch_seq", "ok", "error"
    ) == multiset(
        *((n, ok, error or reason) for n, (_, ok, error, reason) in enumerate(expected))
    )


def test_type_mismatch_nulls_one_field_and_failed_response_nulls_payload(spark):
    # Synthetic response bodies; all but the first are intentionally invalid.
    bodies = [
        '{"ok":true,"has_more":true,"messages":[{"ts":"1"}]}',
        '{"ok":true,"has_more":"yes","messages":[{"ts":"1"}]}',
        '{"ok":false,"has_more":true,"messages":[{"ts":"1"}]}',
        '{"ok":true,"has_more":tru,"messages":[{"ts":"1"}]}',
    ]
    lines = make_df(
        spark,
        schemas.LANDED_LINES,
        [(n, "history", "C1", body) for n, body in enumerate(bodies)],
    )
    pages = endpoint_pages(lines, schemas.HISTORY).selectExpr(
        "fetch_seq", "ok", "has_more", "messages[0].ts"
    )
    assert collect_rows(pages) == multiset(
        (0, True, True, "1"),
        (1, True, None, "1"),
        (2, False, None, None),
        (3, *[None] * 3),
    )


def test_landing_lines_round_trip_unchanged(spark, tmp_path):
    lines = [
        (1, "history", "C/1", '{"a":\n"新\0'),
        (2, "history", None, None),
        (3, "history", "", ""),
    ]
    write_landing_lines(
        make_df(spark, schemas.LANDED_LINES, [*lines, (4, "stars", "U1", "{}")]),
        str(tmp_path),
    )

    assert collect_rows(
        read_lines(spark, str(tmp_path), schemas.HISTORY).drop("line_id")
    ) == multiset(*lines)
    assert read_lines(spark, str(tmp_path), schemas.MEMBER_LIST).isEmpty()


def test_malformed_envelope_is_read_as_failed_page(spark, tmp_path):
    (tmp_path / "endpoint=history").mkdir()
    (tmp_path / "endpoint=history" / "a.json").write_text(
        '{"fetch_seq":1,"body":"{\\"ok\\":tr'
    )
    pages = read_pages(spark, str(tmp_path), schemas.HISTORY)
    assert collect_rows(pages, "ok", "error") == multiset((None, "unreadable"))
    assert collect_rows(
        read_lines(spark, str(tmp_path), schemas.HISTORY), "folder"
    ) == multiset(("history",))


def test_each_invalid_line_is_reported_once_across_reruns(spark, tmp_path):
    landing, root, routed = (
        str(tmp_path / name) for name in ("landing", "warehouse", "routed")
    )
    Path(landing, "history").mkdir(parents=True)
    # Synthetic lines. Two files end in the same truncated line, and one response has no fetch_seq.
    Path(landing, "history", "a.json").write_text(
        '{"ok":true,"fetch_seq":1}\n{"ok":true}\n<html>\n{"ok":tr'
    )
    Path(landing, "history", "b.json").write_text('{"ok":tr')
    warehouse = Warehouse(spark, root)
    expected = multiset(("no_fetch_seq",), *[("unreadable",)] * 3)

    for _ in range(2):
        valid_pages = read_valid_pages(
            landing, schemas.HISTORY, warehouse.table(schemas.QUARANTINE)
        )
        report_failures(
            warehouse, schemas.HISTORY, read_pages(spark, landing, schemas.HISTORY)
        )
        route_lines(read_lines(spark, landing, schemas.HISTORY), routed)
        assert collect_rows(valid_pages, "fetch_seq") == multiset((1,))
        assert collect_rows(warehouse.read(schemas.QUARANTINE), "reason") == expected
        assert (
            collect_rows(Table(spark, routed, schemas.QUARANTINE).read(), "reason")
            == expected
        )
        assert (
            collect_rows(
                warehouse.read(schemas.failed_responses_spec(schemas.HISTORY)), "error"
            )
            == expected
        )


def test_nested_type_mismatch_nulls_only_that_field(spark):
    body = '{"ok":true,"channels":[{"id":"C1","created":"soon","topic":7},{"id":"C2","created":5}]}'
    lines = make_df(spark, schemas.LANDED_LINES, [(1, "channels", None, body)])
    channels = flatten_channels(endpoint_pages(lines, schemas.CHANNEL_LIST))
    assert collect_rows(channels, "channel_id", "created_epoch") == multiset(
        ("C1", None), ("C2", 5)
    )


def test_raw_responses_take_metadata_from_fields_or_partition_dirs(spark, tmp_path):
    partition_dir = tmp_path / "history" / "channel_id=C7"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.json").write_text(
        '{"ok":true,"fetch_seq":5,"has_more":true}\n\n{"ok":tr\n{"ok":true}'
    )

    pages = read_pages(spark, str(tmp_path), schemas.HISTORY)
    assert collect_rows(pages, "fetch_seq", "channel_id", "ok", "has_more") == multiset(
        (5, "C7", True, True), (None, "C7", None, None), (None, "C7", False, None)
    )


def test_missing_landing_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "mistyped"), schemas.HISTORY)


def test_replace_supports_self_overwrite_and_empty_input(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES)
    assert table.read().isEmpty()
    table.replace(make_df(spark, NOTES, [(1, "a"), (2, None)]))
    table.replace(table.read().filter("id = 2"))
    assert collect_rows(table.read()) == multiset((2, None))

    table.replace(table.read().filter("id = 3"))
    assert table.exists() and table.read().isEmpty()


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES)
    table.replace(make_df(spark, NOTES, [(1, "a")]))
    with pytest.raises(PySparkException):
        table.replace(table.read().selectExpr("id", "raise_error(text) AS text"))
    assert collect_rows(table.read()) == multiset((1, "a"))


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_partition_and_full_overwrite_ignore_session_mode(
    spark, tmp_path, session_mode
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", session_mode)
    table = Table(session, str(tmp_path), MONTHLY_NOTES)
    table.replace(
        make_df(session, MONTHLY_SCHEMA, [(1, "a", 201601), (2, "b", 201602)])
    )
    january_files = data_files(Path(table.path, "month_key=201601"))

    table.replace_months(make_df(session, MONTHLY_SCHEMA, [(3, "", 201602)]))
    assert collect_rows(table.read()) == multiset((1, "a", 201601), (3, "", 201602))
    assert january_files and january_files <= data_files(table.path)

    table.replace(make_df(session, MONTHLY_SCHEMA, [(4, "d", 201603)]))
    assert collect_rows(table.read()) == multiset((4, "d", 201603))


def test_recover_completes_interrupted_partition_swap_once(spark, tmp_path):
    table = Table(spark, str(tmp_path), MONTHLY_NOTES)
    table.replace(
        make_df(spark, MONTHLY_SCHEMA, [(1, "old", 201601), (4, "old", 201604)])
    )
    # Simulate a crash mid-swap: January is not yet replaced, February is deleted, March is partly deleted.
    new_rows = [(1, "new", 201601), (2, "new", 201602), (3, "new", 201603)]
    make_df(spark, MONTHLY_SCHEMA, new_rows).write.partitionBy("month_key").parquet(
        f"{table.path}/.spark-staging-1"
    )
    Path(table.path, "month_key=201603").mkdir()

    table.recover()
    assert collect_rows(table.read()) == multiset(*new_rows, (4, "old", 201604))

    table.replace_months(make_df(spark, MONTHLY_SCHEMA, [(2, "newer", 201602)]))
    table.recover()
    assert collect_rows(table.read([201602, 201612])) == multiset((2, "newer", 201602))


def test_recover_ignores_incomplete_staging_write(spark, tmp_path):
    table = Table(spark, str(tmp_path), MONTHLY_NOTES)
    table.replace(make_df(spark, MONTHLY_SCHEMA, [(1, "old", 201601)]))
    writer = make_df(spark, MONTHLY_SCHEMA, [(1, "partial", 201601)]).write.partitionBy(
        "month_key"
    )
    no_marker_writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.path}/.spark-staging-1")

    table.recover()
    assert collect_rows(table.read()) == multiset((1, "old", 201601))


def test_append_does_not_commit_files_from_interrupted_append(spark, tmp_path):
    table = Table(spark, str(tmp_path), MONTHLY_NOTES)
    df = make_df(spark, MONTHLY_SCHEMA, [(1, "a", 201601)])
    # Simulate a crash between task commit and job commit.
    df.write.partitionBy("month_key").parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000"
    )

    table.append_absent(df)
    assert collect_rows(table.read()) == multiset((1, "a", 201601))


def test_append_absent_deduplicates_and_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES)
    for _ in range(2):
        table.append_absent(make_df(spark, NOTES, [(1, "a"), (1, "a"), (2, "b")]))
    assert collect_rows(table.read()) == multiset((1, "a"), (2, "b"))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_write_table_round_trips_each_format(spark, tmp_path, file_format):
    df = make_df(spark, NOTES, [(1, "it's, 新"), (2, None)])
    write_table(df, str(tmp_path / "out"), format=file_format)
    assert collect_rows(
        spark.read.load(str(tmp_path / "out"), file_format, df.schema)
    ) == collect_rows(df)


def test_scratch_dir_is_created_under_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(create_scratch_dir(session, "anything")).parent == tmp_path


def test_scratch_scope_removes_only_its_own_dirs(spark):
    existing_dir = Path(create_scratch_dir(spark, "before").removeprefix("file:"))
    with scratch_scope():
        (scoped_uri,) = run_concurrently(
            spark, lambda: create_scratch_dir(spark, "inside")
        )
        scoped_dir = Path(scoped_uri.removeprefix("file:"))
        assert scoped_dir.exists()
    assert existing_dir.exists() and not scoped_dir.exists()


def test_staged_result_is_readable_after_intermediate_dirs_are_removed(spark):
    scratch_dirs = []

    def build():
        scratch_dirs.append(create_scratch_dir(spark, "step"))
        spark.range(3).write.parquet(scratch_dirs[0], mode="append")
        return spark.read.parquet(scratch_dirs[0])

    assert stage_result(spark, build).count() == 3
    assert not Path(scratch_dirs[0].removeprefix("file:")).exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
