"""End-to-end tests of the refresh job, from the CLI to the views, on a small synthetic workspace."""

import json
import shutil
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from chatmart import schemas
from chatmart.catalog import discover_queries
from chatmart.cli import main
from chatmart.plans.queries import warehouse_refresh
from chatmart.session import run_concurrently
from chatmart.sources.dataset import Dataset
from chatmart.sources.landing import write_landing_lines
from chatmart.warehouse.store import Warehouse, WarehouseError
from chatmart.warehouse.views import register_views
from tests.support import multiset, data_files, make_df, item, collect_rows

FIRST_BOUND = "1451610000"
SECOND_BOUND = "1451700000"
MIDNIGHT = "1451606400.000001"
JUST_BEFORE = "1451606399.999999"


def response(fetch_seq: int, **fields) -> dict:
    return {"ok": True, "fetch_seq": fetch_seq, **fields}


MESSAGE_STAR = {"type": "message", "channel": "C1", "message": item(JUST_BEFORE, "U9")}
FIRST_EXPORT = {
    "members": [
        response(
            1,
            members=[
                {
                    "id": "U1",
                    "name": "ada",
                    "real_name": "Ada O'Neil",
                    "tz": "Europe/Dublin",
                },
                {"id": "U2", "name": "bo"},
                {"id": "U3", "name": "helper", "is_bot": True},
            ],
        )
    ],
    "channels": [
        response(
            2,
            channels=[
                {
                    "id": "C1",
                    "name": "general",
                    "created": 1388534400,
                    "members": ["U1", "U2", "U9"],
                },
                {"id": "C2", "name": "quiet", "created": 1420070399, "members": []},
            ],
        )
    ],
    "user_groups": [
        response(
            3,
            usergroups=[
                {"id": "S1", "users": ["U1", "U2"], "prefs": {"channels": ["C1"]}},
                {"id": "S2"},
            ],
        )
    ],
    "stars": [
        response(4, member_id="U1", items=[MESSAGE_STAR, {"type": "file"}]),
        response(5, member_id="U1", items=[{"type": "channel", "channel": "C2"}]),
        response(6, member_id="U2", ok=False, error="not_allowed"),
    ],
    "history": [
        response(
            7,
            channel_id="C1",
            messages=[
                item(
                    MIDNIGHT, "U1", "it's midnight 新年", tada=["U2", "U9"], eyes=["U2"]
                ),
                item(JUST_BEFORE, "U9", "bye"),
            ],
        ),
        response(
            8,
            channel_id="C1",
            messages=[
                item(JUST_BEFORE, "U9", "bye 2015"),
                item("1451563200.000100", None, None),
                {"type": "other", "ts": "1451563100.000000"},
            ],
        ),
    ],
}
# A new message, and an existing one with edited text, one reaction removed and another added.
SECOND_PAGE = response(
    9,
    channel_id="C1",
    messages=[
        item("1451653200.000200", "U2", "lunch?"),
        item(MIDNIGHT, "U1", "happy new year", tada=["U2", "U9"], wave=["U3"]),
    ],
)
FAILING_EXPORT = {
    "history": [SECOND_PAGE, '{"ok":tr'],
    "channels": [
        response(10, channels=[{"id": "C3", "members": ["U1"]}]),
        '{"ok":false}',
    ],
    "user_groups": [response(11, usergroups=[])],
    "stars": [
        response(12, member_id="U1", ok=False),
        response(13, member_id="U2", items=[MESSAGE_STAR]),
    ],
}
PAGE_OF_2018 = response(20, channel_id="C1", messages=[item("1520000000.1")])
FIRST_OF_TWO_STAR_PAGES = response(
    14, member_id="U1", paging={"pages": 2}, items=[MESSAGE_STAR]
)
ONLY_STAR_PAGE = response(16, member_id="U2", paging={"pages": 1}, items=[MESSAGE_STAR])
REQUESTED_WINDOW = {"oldest": FIRST_BOUND, "latest": SECOND_BOUND}
PARTIAL_WINDOW = {"oldest": FIRST_BOUND, "latest": "1451650000"}
SECOND_LOADS = {
    "plain": ([], {"history": [SECOND_PAGE]}),
    "lookback": (["--lookback", "86400"], {"history": [SECOND_PAGE]}),
    "reprocess": (["--reprocess"], {"history": [SECOND_PAGE]}),
    "failures": ([], FAILING_EXPORT),
    "cut_off_stars": (
        [],
        {
            "stars": [
                FIRST_OF_TWO_STAR_PAGES,
                '{"ok":true,"member_id":"U1","fet',
                ONLY_STAR_PAGE,
            ]
        },
    ),
    "strict": (
        ["--strict"],
        {
            "history": [
                {**SECOND_PAGE, **REQUESTED_WINDOW},
                response(10, channel_id="C2", **PARTIAL_WINDOW),
            ]
        },
    ),
    "years_later": (["--latest", "1530000000"], {"history": [PAGE_OF_2018]}),
    "init": (["--init", "--fiscal-start", "4"], {"members": FIRST_EXPORT["members"]}),
}


def write_landing_files(folder: Path, **lines_by_endpoint) -> str:
    for endpoint, lines in lines_by_endpoint.items():
        (folder / endpoint).mkdir(parents=True)
        text = "\n".join(
            line if isinstance(line, str) else json.dumps(line) for line in lines
        )
        (folder / endpoint / "responses.json").write_text(text)
    return str(folder)


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory) -> Warehouse:
    root = str(tmp_path_factory.mktemp("warehouse"))
    landing_dir = write_landing_files(
        tmp_path_factory.mktemp("landing"), **FIRST_EXPORT
    )
    main(["refresh", root, landing_dir, "--latest", FIRST_BOUND, "--init"])
    return Warehouse(spark, root)


def copy_warehouse(warehouse: Warehouse, folder: Path) -> Warehouse:
    return Warehouse(
        warehouse.spark, str(shutil.copytree(warehouse.root, folder / "warehouse"))
    )


def row_counts(warehouse: Warehouse, *tables: str) -> list[int]:
    return [warehouse.read(getattr(schemas, name.upper())).count() for name in tables]


@pytest.fixture
def warehouse(first_load, tmp_path) -> Warehouse:
    return copy_warehouse(first_load, tmp_path)


@pytest.fixture(scope="module")
def after(spark, first_load, tmp_path_factory) -> dict[str, Warehouse]:
    """Run the second-load scenarios concurrently on warehouse copies and return the copies by scenario."""

    def run_refresh(scenario: str, folder: Path) -> tuple[str, Warehouse]:
        cli_args, export = SECOND_LOADS[scenario]
        warehouse = copy_warehouse(first_load, folder)
        landing_dir = write_landing_files(folder / "landing", **export)
        main(
            [
                "refresh",
                warehouse.root,
                landing_dir,
                "--latest",
                SECOND_BOUND,
                *cli_args,
            ]
        )
        return scenario, warehouse

    tasks = (
        partial(run_refresh, scenario, tmp_path_factory.mktemp(scenario))
        for scenario in SECOND_LOADS
    )
    return dict(run_concurrently(spark, *tasks))


def test_first_load(first_load):
    assert dict(first_load.row_counts().collect()) == {
        "members": 4,
        "channels": 3,
        "channel_members": 3,
        "user_groups": 2,
        "group_members": 2,
        "group_channels": 1,
        "stars": 2,
        "messages": 3,
        "reactions": 3,
        "load_log": 1,
        "dates": 1096,
        "times": 86_400,
    }
    assert collect_rows(
        first_load.messages, "message_id", "member_id", "text"
    ) == multiset((1, "U1", "it's midnight 新年"), (2, "U9", "bye 2015"), (3, "", ""))
    failures = first_load.read(schemas.failed_responses_spec(schemas.STAR_LIST))
    assert collect_rows(failures, "request_id", "error") == multiset(
        ("U2", "not_allowed")
    )


def test_fact_view_joins_to_dimension_views(spark, first_load):
    register_views(Dataset(spark, first_load.root))
    star_join_sql = """
        SELECT user_name, channel_name, holiday_text, standard_time
        FROM fact_message JOIN dim_member USING (member_id)
        JOIN dim_date USING (date_key) JOIN dim_time USING (time_key)
        JOIN dim_channel USING (channel_id)"""
    assert collect_rows(spark.sql(star_join_sql)) == multiset(
        ("ada", "general", "New Year's Day", "12:00:00 AM"),
        ("Unknown", "general", None, "11:59:59 PM"),
        ("Unknown", "general", None, "12:00:00 PM"),
    )
    assert collect_rows(spark.table("dim_reaction_received")) == multiset(
        (1, "ada", "Ada O'Neil")
    )
    assert spark.table("stage_stars").count() == 2


@pytest.mark.parametrize(
    ("load", "history_counts", "edited"),
    [
        ("plain", [4, 3, 2], False),
        ("lookback", [4, 4, 2], True),
        ("reprocess", [2, 3, 1], True),
    ],
)
def test_second_load(after, load, history_counts, edited):
    assert (
        row_counts(after[load], "messages", "reactions", "load_log") == history_counts
    )
    assert row_counts(after[load], "members", "channel_members", "stars") == [4, 3, 2]
    assert (("happy new year",) in collect_rows(after[load].messages, "text")) == edited


def test_failed_responses_preserve_high_water_mark_and_snapshots(after):
    warehouse = after["failures"]
    assert row_counts(warehouse, "messages", "channels", "channel_members") == [4, 4, 3]
    assert row_counts(warehouse, "user_groups", "group_members", "group_channels") == [
        0,
        0,
        0,
    ]
    assert collect_rows(warehouse.read(schemas.STARS), "member_id") == multiset(
        ("U1",), ("U1",), ("U2",)
    )
    assert collect_rows(warehouse.load_log, "high_water") == multiset(
        (Decimal(FIRST_BOUND),)
    )
    failures = warehouse.read(schemas.failed_responses_spec(schemas.HISTORY))
    assert collect_rows(failures, "error") == multiset(("unreadable",))


def test_truncated_star_response_preserves_existing_stars(after):
    assert collect_rows(
        after["cut_off_stars"].read(schemas.STARS), "member_id"
    ) == multiset(("U1",), ("U1",), ("U2",))


def test_strict_refresh_caps_high_water_mark_at_incomplete_channel(after):
    high_water_marks = collect_rows(after["strict"].load_log, "high_water")
    assert high_water_marks == multiset(
        (Decimal(FIRST_BOUND),), (Decimal(PARTIAL_WINDOW["latest"]),)
    )
    assert row_counts(after["strict"], "messages", "stars", "incomplete_channels") == [
        4,
        2,
        1,
    ]


def test_temporary_and_published_views_reflect_new_loads_automatically(
    spark, warehouse, tmp_path
):
    def query_views() -> list:
        sql_template = """SELECT DISTINCT date_key DIV 100, user_name
                       FROM {0}fact_message JOIN {0}dim_member USING (member_id)"""
        readers = ((spark, ""), (spark, "chat."), (spark.newSession(), "chat."))
        return [
            collect_rows(session.sql(sql_template.format(prefix)))
            for session, prefix in readers
        ]

    main(["publish", warehouse.root, "chat"])
    register_views(warehouse)
    assert query_views() == [multiset((201512, "Unknown"), (201601, "ada"))] * 3

    member_update = response(21, members=[{"id": "U1", "name": "lovelace"}])
    landing_dir = write_landing_files(
        tmp_path / "landing", history=[PAGE_OF_2018], members=[member_update]
    )
    main(["refresh", warehouse.root, landing_dir, "--latest", "1530000000"])
    main(["compact", warehouse.root, "201601"])
    assert (
        query_views()
        == [multiset((201512, "Unknown"), (201601, "lovelace"), (201803, "lovelace"))]
        * 3
    )


def test_compaction_preserves_rows_and_reduces_file_count(warehouse):
    messages = warehouse.table(schemas.MESSAGES)
    messages.append(messages.read())
    rows_before = collect_rows(messages.read())
    files_before = data_files(messages.path)

    main(["compact", warehouse.root, "201601"])
    assert collect_rows(messages.read()) == rows_before
    assert len(data_files(messages.path)) == len(files_before) - 1


def test_date_dimension_extends_to_cover_new_messages(after):
    assert row_counts(after["years_later"], "dates") == [1096 + 2 * 365]


def test_reinitialising_resets_warehouse(after):
    assert row_counts(after["init"], "members", "channels", "messages", "stars") == [
        4,
        1,
        0,
        0,
    ]
    fiscal_start_months = (
        after["init"].read(schemas.DATES).filter("fiscal_month = 1").select("month")
    )
    assert collect_rows(fiscal_start_months.distinct()) == multiset((4,))


def test_warehouse_rejects_accidental_overwrite(warehouse):
    with pytest.raises(WarehouseError, match="already holds"):
        warehouse.initialise()
    with pytest.raises(WarehouseError, match="into itself"):
        warehouse.import_tables(warehouse, [schemas.MESSAGES])
    assert row_counts(warehouse, "messages") == [3]


def test_refresh_rejects_uninitialised_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="not initialised"):
        main(
            [
                "refresh",
                str(tmp_path / "nowhere"),
                str(tmp_path),
                "--latest",
                FIRST_BOUND,
            ]
        )
    assert not (tmp_path / "nowhere").exists()


def test_refresh_query_rejects_folder_without_stored_tables(
    spark, sample_dir, tmp_path
):
    shutil.copy(Path(sample_dir("sf0.001"), schemas.LANDED_LINES.folder), tmp_path)
    with pytest.raises(WarehouseError, match="not initialised"):
        warehouse_refresh(spark, str(tmp_path))


def test_reprocess_without_landed_history_leaves_warehouse_unchanged(
    warehouse, tmp_path
):
    landing_dir = write_landing_files(
        tmp_path / "landing", members=FIRST_EXPORT["members"]
    )
    files_before = data_files(warehouse.root)
    with pytest.raises(SystemExit, match="no history"):
        main(
            [
                "refresh",
                warehouse.root,
                landing_dir,
                "--latest",
                SECOND_BOUND,
                "--reprocess",
            ]
        )
    assert data_files(warehouse.root) == files_before


def test_stream_applies_late_arriving_changes(spark, warehouse, tmp_path):
    line = (9, "history", "C1", json.dumps(SECOND_PAGE))
    write_landing_lines(
        make_df(spark, schemas.LANDED_LINES, [line]),
        str(tmp_path / "landing" / "second"),
    )
    for _ in range(2):
        main(
            [
                "stream",
                warehouse.root,
                str(tmp_path / "landing"),
                "--checkpoint",
                str(tmp_path / "c"),
            ]
        )

    assert row_counts(warehouse, "messages", "reactions", "load_log") == [4, 4, 1]
    assert (1, "happy new year") in collect_rows(
        warehouse.messages, "message_id", "text"
    )


def test_named_queries_and_sql_run_on_warehouse(spark, first_load, tmp_path, capsys):
    output_dir = str(tmp_path / "found")
    main(
        [
            "query",
            "search_messages",
            first_load.root,
            "--set",
            "term=BYE",
            "--output",
            output_dir,
        ]
    )
    assert collect_rows(spark.read.parquet(output_dir), "text") == multiset(
        ("bye 2015",)
    )

    main(["sql", first_load.root, "SELECT user_full_name FROM dim_reaction_received"])
    assert "Ada O'Neil" in capsys.readouterr().out

    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
