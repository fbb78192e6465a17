"""Explicit schemas for the chat service's API responses and the warehouse tables.

Schemas are never inferred: inference costs an extra scan and fails on an empty table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

UNKNOWN = "Unknown"

MESSAGE_KEY = ("channel_id", "member_id", "epoch_ts")
# MESSAGE_KEY reordered for grouping and joins. Spark sorts on a prefix of the first column
# before comparing full rows, and a hot channel would make those prefixes identical.
MESSAGE_MATCH = ["epoch_ts", "channel_id", "member_id"]
REACTION_KEY = ("message_id", "reaction_name", "member_id")

# Orders records across all landed responses. Deduplication keeps the latest record.
ARRIVAL_ORDER = ("fetch_seq", "item_index")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def typed(kind: str, *names: str) -> dict[str, str]:
    """Map each column name to the data type `kind`."""
    return dict.fromkeys(names, kind)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema and storage layout of a table.

    A monthly table is partitioned by `month_key` (yyyymm). If `bucket_by` is set, a warehouse also
    buckets each partition by a hash of that column.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    monthly: bool = False
    prefix: str = ""
    bucket_by: str | None = None

    @property
    def sql_name(self) -> str:
        """The table name used by the reporting views."""
        return f"stage_{self.name}"

    @property
    def folder(self) -> str:
        return f"{self.prefix}{self.name}.parquet"


@dataclass(frozen=True, eq=False)
class Endpoint:
    """An API endpoint of the chat service.

    `body` is the response schema and `payload` names its array of records. `request` is the
    schema of the request parameters and `subject` names the channel or member id parameter.
    """

    name: str
    table: str
    payload: str
    body: Mapping[str, str]
    request: Mapping[str, str] = field(default_factory=dict)
    subject: str | None = None

    @property
    def pages(self) -> TableSpec:
        """The table spec for this endpoint's parsed responses, one row per response."""
        return TableSpec(
            self.table, {**PAGE_HEADER, **self.request, **self.body}, ("fetch_seq",)
        )


PAGE_HEADER = {
    "fetch_seq": "bigint",
    "export_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "ok": "boolean",
    "error": "string",
}

MEMBER_LIST = Endpoint(
    name="members",
    table="member_pages",
    payload="members",
    body={"members": """array<struct<
            id:string, name:string, real_name:string, tz:string, is_deleted:boolean,
            is_admin:boolean, is_owner:boolean, is_primary_owner:boolean, is_bot:boolean,
            profile:struct<email:string, image_512:string>>>"""},
)
CHANNEL_LIST = Endpoint(
    name="channels",
    table="channel_pages",
    payload="channels",
    body={"channels": """array<struct<
            id:string, name:string, created:bigint, creator:string, is_deleted:boolean,
            is_archived:boolean, is_general:boolean, is_member:boolean, members:array<string>,
            topic:struct<value:string, creator:string>,
            purpose:struct<value:string, creator:string>>>"""},
)
GROUP_LIST = Endpoint(
    name="user_groups",
    table="group_pages",
    payload="usergroups",
    body={"usergroups": """array<struct<
            id:string, name:string, description:string, handle:string, users:array<string>,
            prefs:struct<channels:array<string>>>>"""},
)
STAR_LIST = Endpoint(
    name="stars",
    table="star_pages",
    payload="items",
    body={
        "paging": "struct<count:int, pages:int>",
        "items": """array<struct<
            type:string, channel:string, message:struct<type:string, ts:string, user:string>>>""",
    },
    request={"member_id": "string", "page_no": "int"},
    subject="member_id",
)
HISTORY = Endpoint(
    name="history",
    table="history_pages",
    payload="messages",
    body={
        "has_more": "boolean",
        "messages": """array<struct<
            type:string, ts:string, user:string, text:string,
            reactions:array<struct<name:string, users:array<string>>>>>""",
    },
    request=typed("string", "channel_id", "oldest", "latest"),
    subject="channel_id",
)
ENDPOINTS = (MEMBER_LIST, CHANNEL_LIST, GROUP_LIST, STAR_LIST, HISTORY)

LANDED_LINES = TableSpec(
    "landed_lines",
    {"fetch_seq": "bigint", **typed("string", "folder", "request_id", "body")},
    key=("fetch_seq",),
)
# `line_id` is the line's `fetch_seq`, falling back to its source file plus a hash of its text.
QUARANTINE = TableSpec(
    "quarantine",
    {
        "fetch_seq": "bigint",
        **typed("string", "folder", "request_id", "reason", "error", "body", "line_id"),
    },
    key=("line_id",),
)

# The three upserted tables store the `fetch_seq` that last updated each row, so that a
# late-arriving older page cannot overwrite newer data.
MEMBERS = TableSpec(
    "members",
    {
        **typed(
            "string",
            "member_id",
            "name",
            "real_name",
            "time_zone",
            "email",
            "image_url",
        ),
        **typed(
            "boolean",
            "is_deleted",
            "is_admin",
            "is_owner",
            "is_primary_owner",
            "is_bot",
        ),
        "fetch_seq": "bigint",
    },
    key=("member_id",),
    prefix="stored_",
)
CHANNELS = TableSpec(
    "channels",
    {
        **typed("string", "channel_id", "name"),
        "created_epoch": "bigint",
        **typed("string", "creator_member_id", "topic", "topic_creator_member_id"),
        **typed("string", "purpose", "purpose_creator_member_id"),
        **typed("boolean", "is_deleted", "is_archived", "is_general", "is_member"),
        "fetch_seq": "bigint",
    },
    key=("channel_id",),
    prefix="stored_",
)
MESSAGES = TableSpec(
    "messages",
    {
        "message_id": "bigint",
        **typed("string", *MESSAGE_KEY, "text"),
        "fetch_seq": "bigint",
    },
    key=("message_id",),
    monthly=True,
    prefix="stored_",
    bucket_by="channel_id",
)
REACTIONS = TableSpec(
    "reactions",
    {"message_id": "bigint", **typed("string", "reaction_name", "member_id")},
    key=REACTION_KEY,
    monthly=True,
    prefix="stored_",
)
CHANNEL_MEMBERS = TableSpec(
    "channel_members", typed("string", "member_id", "channel_id"), prefix="stored_"
)
USER_GROUPS = TableSpec(
    "user_groups",
    typed("string", "user_group_id", "name", "description", "handle"),
    key=("user_group_id",),
    prefix="stored_",
)
GROUP_MEMBERS = TableSpec(
    "group_members", typed("string", "member_id", "user_group_id"), prefix="stored_"
)
GROUP_CHANNELS = TableSpec(
    "group_channels", typed("string", "channel_id", "user_group_id"), prefix="stored_"
)
STARS = TableSpec(
    "stars",
    typed(
        "string",
        "member_id",
        "star_type",
        "channel_id",
        "epoch_ts",
        "message_member_id",
    ),
    prefix="stored_",
)
LOAD_LOG = TableSpec(
    "load_log",
    {"run_id": "bigint", "high_water": "decimal(20,6)", "created_at": "timestamp_ntz"},
    key=("run_id",),
)
STAGE_TABLES = (
    MEMBERS,
    CHANNELS,
    CHANNEL_MEMBERS,
    USER_GROUPS,
    GROUP_MEMBERS,
    GROUP_CHANNELS,
    STARS,
    MESSAGES,
    REACTIONS,
    LOAD_LOG,
)

DATES = TableSpec(
    "dates",
    {
        "date_key": "int",
        "date": "date",
        "day": "int",
        **typed("string", "day_suffix", "day_of_week"),
        **typed(
            "int",
            "dow_in_month",
            "day_of_year",
            "week_of_year",
            "week_of_month",
            "month",
        ),
        "month_name": "string",
        "quarter": "int",
        "quarter_name": "string",
        "year": "int",
        **typed("string", "standard_date", "holiday_text"),
        **typed("int", "fiscal_month", "fiscal_quarter"),
        **typed("string", "fiscal_quarter_name", "fiscal_year"),
    },
    key=("date_key",),
)
TIMES = TableSpec(
    "times",
    {
        "time_key": "int",
        **typed("string", "time", "hour", "military_hour", "minute", "second"),
        **typed("string", "am_pm", "standard_time"),
    },
    key=("time_key",),
)
WAREHOUSE_TABLES = (*STAGE_TABLES, DATES, TIMES)

# Single row holding the highest message id assigned so far. Avoids scanning all ids on each load.
LAST_MESSAGE_ID = TableSpec("last_message_id", {"message_id": "bigint"})

# One row per history reset, which deletes all messages and restarts id assignment.
HISTORY_RESETS = TableSpec("history_resets", {"reset_at": "timestamp_ntz"})

# History pages that a stream buffers until their channel appears in a channel listing.
WAITING_PAGES = TableSpec("waiting_pages", HISTORY.pages.columns, key=("fetch_seq",))

# Incomplete inputs that blocked the last strict load.
INCOMPLETE_CHANNELS = TableSpec(
    "incomplete_channels", {"channel_id": "string", "complete_to": "decimal(20,6)"}
)
INCOMPLETE_STARS = TableSpec("incomplete_stars", typed("string", "member_id", "status"))

MESSAGE_FAULTS = TableSpec(
    "message_faults",
    {
        "fetch_seq": "bigint",
        "item_index": "int",
        **typed("string", *MESSAGE_KEY, "problem", "stored_text"),
    },
    key=ARRIVAL_ORDER,
)


def failed_responses_spec(endpoint: Endpoint) -> TableSpec:
    """Return the failed-request table spec. Each endpoint has its own, so loads can run concurrently."""
    columns = {
        **typed("bigint", "fetch_seq", "export_id"),
        **typed("string", "request_id", "error", "line_id"),
    }
    return TableSpec(f"failed_{endpoint.table}", columns, key=("line_id",))
