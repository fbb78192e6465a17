"""Test each audit and report on small synthetic edge-case datasets against hand-computed results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from chatmart.catalog import discover_queries
from tests.support import multiset, item, make_page, collect_rows, write_dataset


class Example(NamedTuple):
    """A query's input `tables` and its `expected` rows after filtering by `where` and selecting `columns`."""

    tables: dict
    columns: str
    expected: list[tuple]
    where: str = "true"


def at(iso_timestamp: str, fraction: str = "") -> str:
    return f"{int(datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp())}{fraction}"


def make_messages(*rows: tuple, channel: str = "C1", first_id: int = 1) -> list[tuple]:
    """Build message table rows from (author, timestamp[, text]) tuples."""
    return [
        (message_id, channel, *row) for message_id, row in enumerate(rows, first_id)
    ]


def history(
    fetch_seq: int, *items: dict, export: int = 1, channel: str = "C1", **fields
) -> dict:
    return make_page(
        fetch_seq, export, channel_id=channel, messages=list(items), **fields
    )


def stars(
    fetch_seq: int,
    member_id: str,
    *timestamps: str,
    export: int = 1,
    page_no: int = 1,
    **fields,
) -> dict:
    items = [
        {"type": "Message", "channel": "C1", "message": item(ts)} for ts in timestamps
    ]
    return make_page(
        fetch_seq, export, member_id=member_id, page_no=page_no, items=items, **fields
    )


def make_user_group(users: list, channels: list) -> dict:
    return {"id": "S1", "users": users, "prefs": {"channels": channels}}


AUDITS = {
    "failed_response_summary": Example(
        {
            "member_pages": [
                *[make_page(1, error="ignored")] * 2,
                make_page(2, ok=None),
                make_page(3, ok=False, error="Denied"),
            ]
        },
        "outcome responses landed_rows",
        [("ok", 1, 2), ("unknown_error", 1, 1), ("Denied", 1, 1)],
    ),
    "out_of_scope_pages": Example(
        {
            "channels": [("C1",), ("Unknown",)],
            "history_pages": [
                history(1, item("1")),
                *[history(2, item("1"), None, channel="c1")] * 2,
                make_page(3, channel_id="Unknown"),
                history(4, channel="C2", ok=False),
            ],
        },
        "request_id pages item_count",
        [("c1", 1, 2), ("Unknown", 1, 0)],
    ),
    "paging_gaps": Example(
        {
            "history_pages": [
                history(1, item("9"), item("8.0"), has_more=True),
                history(2, item("5"), latest="8", has_more=True),
                history(3, latest="5", has_more=True),
            ],
            "star_pages": [
                stars(4, "U1", paging={"pages": 2}),
                stars(5, "U1", page_no=2, ok=False),
                stars(6, "U2"),
            ],
        },
        "endpoint fetch_seq resume_from",
        [("history", 1, "8.0"), ("history", 3, None), ("stars", 4, "2")],
    ),
    "unanswered_requests": Example(
        {
            "channels": [("C1",), ("C2",), ("C3",)],
            "history_pages": [
                history(1),
                history(2, export=2, channel="C2", ok=False, error="ratelimited"),
                history(3, export=2, channel="C3", ok=False),
                history(4, export=2, channel="C3"),
            ],
        },
        "request_id status last_error",
        [("C1", "never_landed", None), ("C2", "failed", "ratelimited")],
    ),
    "load_log_coverage": Example(
        {
            "load_log": [(9, 300), (2, Decimal("100.5")), (5, 50), (7, 50)],
            "messages": make_messages(
                *(
                    ("U1", ts)
                    for ts in ("0", "50", "100.5", "100.500001", "200", "301", "-9")
                )
            ),
        },
        "run_id oldest set_back messages",
        [
            (2, 0, False, 2),
            (5, Decimal("100.5"), True, 0),
            (7, 50, False, 0),
            (9, 50, False, 3),
        ],
    ),
    "missed_reactions": Example(
        {
            "messages": make_messages(("U1", "1"), ("U1", "2")),
            "reactions": [(1, "kept", "U2"), (1, "gone", "U2"), (2, "unseen", "U2")],
            "history_pages": [
                history(1, item("1", stale=["U2"])),
                history(2, item("1", kept=["U2", None])),
            ],
        },
        "message_id reaction_name member_id status",
        [(1, "gone", "U2", "removed"), (1, "kept", "", "missed")],
    ),
    "message_edit_history": Example(
        {
            "messages": make_messages(("U1", "1", "a"), ("U1", "2", None)),
            "history_pages": [
                *[
                    history(
                        1, item("1", text="a"), item("1", text="A"), item("2", text="")
                    )
                ]
                * 2,
                history(2, item("1", text="a")),
            ],
        },
        "edit_no fetch_seq item_index old_text new_text",
        [(1, 1, 1, "a", "A"), (2, 2, 0, "A", "a")],
    ),
    "vanished_messages": Example(
        {
            "messages": make_messages(
                ("U2", "10"), ("U1", "15"), ("U1", "16.0"), ("U2", "20"), ("U1", "25")
            ),
            "history_pages": [
                history(1, item("20"), item("16"), item("15"), item("10")),
                history(2, item("40"), item("30")),
                history(3, item("20"), item("10"), export=2),
            ],
        },
        "epoch_ts first_missing_export",
        [("15", 2), ("16.0", 1)],
    ),
    "channel_membership_changes": Example(
        {
            "channel_members": [("U1", "C1"), ("U1", "C2"), (None, "C1")],
            "channel_pages": [
                make_page(
                    1, channels=[{"id": "C1", "members": ["U1", "u1", "u1", None]}]
                ),
                make_page(2, 2, None),
            ],
        },
        "channel_id member_id change",
        [("C1", "u1", "joined"), ("C2", "U1", "left")],
    ),
    "member_attribute_history": Example(
        {
            "member_pages": [
                make_page(n, n, members=[{"id": "U1", "name": name}])
                for n, name in enumerate(["a", "a", None, "a"])
            ]
        },
        "version_no name from_export until_export",
        [(1, "a", 0, 2), (2, None, 2, 3), (3, "a", 3, None)],
    ),
    "channel_attribute_history": Example(
        {
            "channel_pages": [
                make_page(
                    1,
                    1,
                    channels=[
                        {"id": "C1", "name": "draft"},
                        {"id": "C1", "name": "ops"},
                    ],
                ),
                make_page(2, 2, False, channels=[{"id": "C1", "name": "refused"}]),
                make_page(
                    3, 3, channels=[{"id": "C1", "name": "ops", "is_archived": True}]
                ),
            ]
        },
        "name is_archived from_export until_export",
        [("ops", None, 1, 3), ("ops", True, 3, None)],
    ),
    "orphan_key_audit": Example(
        {
            "members": [("U1",)],
            "channel_members": [
                (member_id, "C1")
                for member_id in ("U1", "u1", "u1", "", None, "Unknown")
            ],
        },
        "link_name total_rows blank_rows orphan_rows orphan_ids",
        [
            ("membership_member", 6, 2, 3, 2),
            ("membership_channel", 6, 0, 6, 1),
            ("reaction_member", 0, 0, 0, 0),
        ],
        "link_name LIKE '%member%'",
    ),
    "column_length_audit": Example(
        {
            "reactions": [(1, "x" * 50, ""), (2, "🙂" * 26, "")],
            "channels": [("C1", None)],
        },
        "column_name filled_rows max_length too_long",
        [("reaction_name", 2, 52, 1), ("topic", 0, None, 0)],
        "column_name IN ('reaction_name', 'topic')",
    ),
}

REPORTS = {
    "channel_daily_activity": Example(
        {
            "messages": make_messages(
                ("U1", at("2015-09-30 23:59:59", ".999999")),
                ("X", at("2015-10-01")),
                ("U1", "junk"),
            )
            + make_messages(
                ("Y", at("2015-10-01")),
                ("U1", at("2015-10-01")),
                channel="C2",
                first_id=4,
            ),
            "reactions": [(2, "a", "U1"), (4, "a", "U1"), (3, "a", "U1")],
            "members": [("U1",)],
        },
        "channel_name date_key day_of_week fiscal_year messages authors reactions",
        [
            ("Unknown", 20150930, "Wednesday", "FY 14/15", 1, 1, 0),
            ("Unknown", 20151001, "Thursday", "FY 15/16", 3, 2, 2),
        ],
    ),
    "activity_by_weekday_hour": Example(
        {
            "messages": make_messages(
                *(
                    (author, at("2016-01-03 23:59:59"))
                    for author in ("U1", "B1", "X", "")
                )
            ),
            "members": [{"member_id": "U1"}, {"member_id": "B1", "is_bot": True}],
        },
        "military_hour messages human_messages bot_messages unknown_messages",
        [("22", 0, 0, 0, 0), ("23", 4, 1, 1, 2)],
        "day_of_week = 'Sunday' AND military_hour > '21'",
    ),
    "clock_activity": Example(
        {"messages": make_messages(("U1", "0.9"), ("U1", "86400"), ("U1", "46800"))},
        "time_key hour standard_time messages",
        [(0, "00", "12:00:00 AM", 2), (46800, "01", "01:00:00 PM", 1)],
        "messages > 0",
    ),
    "local_time_activity": Example(
        {
            "messages": make_messages(
                ("U1", at("2016-03-13 06:59:59")),
                ("U1", at("2016-03-13 07:00")),
                ("U2", at("2016-03-14 01:00")),
            ),
            "members": [
                {"member_id": "U1", "time_zone": "America/New_York"},
                {"member_id": "U2", "time_zone": "EST"},
            ],
        },
        "time_zone local_hour weekend_messages",
        [("America/New_York", 1, 1), ("America/New_York", 3, 1), ("Unknown", 1, 0)],
    ),
    "fiscal_activity_rollup": Example(
        {
            "messages": make_messages(
                ("U1", at("2014-10-01")),
                ("U1", at("2014-12-31")),
                ("", at("2014-12-31")),
            )
        },
        "fiscal_year fiscal_quarter fiscal_month messages authors",
        [
            ("FY 14/15", 1, 1, 1, 1),
            ("FY 14/15", 1, 3, 2, 1),
            ("FY 14/15", 1, 0, 3, 1),
            ("FY 14/15", 0, 0, 3, 1),
            ("All", 0, 0, 3, 1),
        ],
    ),
    "holiday_activity": Example(
        {
            "messages": make_messages(
                ("U1", at("2016-11-01")),
                ("U2", at("2016-11-01")),
                ("U1", at("2016-11-24")),
            )
        },
        "date_key holiday_text messages week_before week_after",
        [(20161108, "Election Day", 0, 2, 0), (20161124, "Thanksgiving Day", 1, 0, 0)],
    ),
    "rolling_active_members": Example(
        {
            "messages": make_messages(
                ("U1", at("2016-01-01")),
                ("U2", at("2016-01-31")),
                ("", at("2016-02-05")),
            )
        },
        "date_key active_1d active_7d active_30d",
        [
            (20160107, 0, 1, 1),
            (20160108, 0, 0, 1),
            (20160130, 0, 0, 1),
            (20160131, 1, 1, 1),
        ],
        "date_key IN (20160107, 20160108) OR date_key >= 20160130",
    ),
    "cohort_retention": Example(
        {
            "messages": make_messages(
                ("U1", at("2015-12-31")),
                ("U2", at("2015-12-01")),
                ("U1", at("2016-02-01")),
                ("", "5"),
            )
        },
        "cohort_month months_since active_members retention",
        [(201512, 0, 2, 1.0), (201512, 2, 1, 0.5)],
    ),
    "conversation_sessions": Example(
        {
            "messages": make_messages(
                ("U1", "85000"), ("", "86800.999999"), ("U1", "86800"), ("U2", "88601")
            )
        },
        "messages participants",
        [(3, 1), (1, 1)],
    ),
    "channel_reply_times": Example(
        {
            "messages": make_messages(
                ("U1", "0.9"),
                ("U2", "1.0"),
                ("U1", "1"),
                ("", "2"),
                ("U2", "3601"),
                ("U1", "7202"),
            )
        },
        "replies median_seconds p90_seconds within_hour",
        [(4, 1, 3601, 3)],
    ),
    "channel_health": Example(
        {
            "channels": [
                {"channel_id": "C1"},
                {"channel_id": "C2"},
                {"channel_id": "C3", "is_archived": True},
            ],
            "channel_members": [("U1", "C1"), ("U2", "C1"), ("U2", "C1"), (None, "C1")],
            "messages": make_messages(("U1", "1"), ("U3", at("2016-04-02")))
            + make_messages(
                ("", at("2016-04-01 23:59:59", ".9")), channel="C2", first_id=3
            ),
        },
        "channel_id members messages posters silent_members status",
        [
            ("C1", 2, 2, 2, 1, "active"),
            ("C2", 0, 1, 0, 0, "dormant"),
            ("C3", 0, 0, 0, 0, "archived"),
        ],
    ),
    "member_scorecard": Example(
        {
            "members": [("U1",), ("U2",), ("Unknown",)],
            "messages": make_messages(("U1", "junk"), ("U1", "2")),
            "reactions": [(1, "a", "U1"), (1, "a", "X"), (99, "a", "U1")],
            "channel_members": [("U1", "C1"), ("U1", "C1"), ("U1", None)],
        },
        "member_id messages channels_joined reactions_given reactions_received messages_with_reactions",
        [("U1", 2, 1, 2, 2, 1), ("U2", 0, 0, 0, 0, 0)],
    ),
    "top_posters_per_channel": Example(
        {
            "messages": make_messages(
                *((author, str(n)) for n, author in enumerate([*"zzaBCDE", "", "", ""]))
            )
        },
        "poster_rank member_id share",
        [(1, "z", 0.2), (2, "B", 0.1), (3, "C", 0.1), (4, "D", 0.1), (5, "E", 0.1)],
    ),
    "top_reacted_messages": Example(
        {
            "messages": make_messages(("U1", "1"), ("U1", "2"), ("U1", "3")),
            "reactions": [(2, "a", "U1"), (2, "a", ""), (1, "a", "U1"), (1, "B", "U1")],
        },
        "message_rank message_id reactors top_reaction",
        [(1, 1, 1, "B"), (2, 2, 2, "a")],
    ),
    "reaction_monthly_trend": Example(
        {
            "messages": make_messages(
                ("U1", at("2015-12-31")),
                ("U1", at("2016-01-01")),
                ("U1", at("2016-03-01")),
            ),
            "reactions": [
                (1, "a", "U1"),
                (2, "a", "U1"),
                (2, "A", "U1"),
                (3, "a", "U1"),
                (99, "a", "U1"),
            ],
        },
        "month_key reaction_name share previous_reactions",
        [
            (201512, "a", 1.0, 0),
            (201601, "a", 0.5, 1),
            (201601, "A", 0.5, 0),
            (201603, "a", 1.0, 0),
        ],
    ),
    "mention_pairs": Example(
        {
            "messages": make_messages(
                ("U1", "1", "<@U2> <@U2|label> <@u3> <@U4|<> <@U1>"), ("", "2", "<@U2>")
            ),
            "members": [("U2", "bo")],
        },
        "mentioned_id mentioned_name mentions messages",
        [("U2", "bo", 2, 1), ("U1", None, 1, 1)],
    ),
    "most_starred_messages": Example(
        {
            "star_pages": [
                stars(1, "U1", "1", "1", "2", "3"),
                stars(2, "U2", "1", "2"),
                stars(3, "U2", "3", export=2, ok=False),
                stars(4, "U3", "3", paging={"count": 0}),
            ],
            "messages": make_messages(("U1", "1"), ("U1", "2.0")),
        },
        "epoch_ts stars star_rank message_id",
        [("1", 2, 1, 1), ("2", 2, 1, None), ("3", 1, 3, None)],
    ),
    "group_activity": Example(
        {
            "group_pages": [
                make_page(
                    1,
                    usergroups=[
                        make_user_group(["U1", None], []),
                        make_user_group(["U1", "U2"], ["C1"]),
                    ],
                ),
                make_page(2, 2, False),
            ],
            "messages": make_messages(("U1", "1"), ("U3", "1"))
            + make_messages(("U1", "2"), channel="C2", first_id=3),
        },
        "group_size active_members messages default_channel_messages",
        [(2, 1, 2, 1)],
    ),
    "group_channel_gaps": Example(
        {
            "group_pages": [
                make_page(
                    1,
                    usergroups=[make_user_group(["U1", "U2", "U3", "X"], ["C1", "C2"])],
                )
            ],
            "members": [
                {"member_id": "U1"},
                {"member_id": "U2"},
                {"member_id": "U3", "is_deleted": True},
            ],
            "channels": [
                {"channel_id": "C1"},
                {"channel_id": "C2", "is_archived": True},
            ],
            "channel_members": [("U1", "C1")],
        },
        "member_id channel_id",
        [("U2", "C1")],
    ),
    "approx_frequent_words": Example(
        {
            "messages": make_messages(
                ("U1", "1", "Größe größe<@U1>it's 42"), ("U1", "junk", "unseen")
            )
        },
        "year word count_estimate total_words",
        [(1970, "größe", 2, 4), (1970, "it", 1, 4), (1970, "s", 1, 4)],
    ),
}

LOADS = {
    "load_history_strict": Example(
        {
            "channels": [("C1",), ("C2",), ("C3",), ("Unknown",)],
            "load_log": [(1, 10)],
            "history_pages": [
                history(1, item("20"), item("10"), oldest="5", latest="20"),
                history(2, item("30"), oldest="20.0", latest="9999999999"),
                history(3, channel="C2", oldest="10", latest="40.5"),
                history(
                    4, item("50"), channel="C2", oldest="10", latest="60", has_more=True
                ),
                history(5, channel="C3", oldest="0", latest="70"),
                history(6, channel="C3", oldest="70", latest="80", has_more=True),
                history(7, channel="C3", oldest=" 70", latest="80"),
            ],
        },
        "channel_id messages complete_to checkpoint",
        [("C1", 2, 1483228800, 40.5), ("C2", 1, 40.5, 40.5), ("C3", 0, 70, 40.5)],
    ),
    "refresh_stars_after_failure": Example(
        {
            "members": [(f"U{n}",) for n in range(1, 6)],
            "stars": [(f"U{n}", "message", "C1", "old") for n in range(1, 7)],
            "star_pages": [
                *[stars(1, "U1", "new", export=2)] * 2,
                stars(2, "U2", export=2),
                stars(3, "U3", "new", export=2, paging={"pages": 2}),
                stars(4, "U3", "new", export=2, page_no=3),
                stars(5, "U4", "new", export=2, ok=None),
                stars(6, "U5", "new"),
            ],
        },
        "member_id epoch_ts is_kept",
        [
            ("U1", "new", False),
            ("U3", "old", True),
            ("U4", "old", True),
            ("U5", "old", True),
        ],
    ),
}

EXAMPLES = AUDITS | REPORTS | LOADS


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since running tiny queries serially leaves most cores idle."""
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str):
        example = EXAMPLES[name]
        result = discover_queries()[name](
            spark, write_dataset(root / name, **example.tables)
        )
        return collect_rows(result.filter(example.where), *example.columns.split())

    selected_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_example, name) for name in selected_names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    assert outcomes[name].result() == multiset(*EXAMPLES[name].expected)
