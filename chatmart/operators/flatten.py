"""Flatten nested API responses into rows.

Each entry keeps its page's `fetch_seq` and `export_id` and its own array position, `item_index`,
for ordering during downstream deduplication. Callers are responsible for filtering the pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_type(column: str, type_name: str) -> str:
    """Build a case-insensitive type predicate. Most types are lowercase, so try the cheaper equality first."""
    return rf"({column} = '{type_name}' OR {column} RLIKE r'(?i)\A{type_name}\z')"


_POSITION_COLUMNS = ("fetch_seq", "export_id", "item_index")
_IS_CHANNEL_STAR = _is_type("entry.type", "channel")
_IS_MESSAGE_STAR = f"{_is_type('entry.type', 'message')} AND {_is_type('entry.message.type', 'message')}"
_MESSAGE_CONTENT = {
    "text": "coalesce(entry.text, '') AS text",
    "reactions": "entry.reactions",
}


def list_length(array_col: str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.expr(f"coalesce(array_size({array_col}), 0)")


def _explode_entries(
    pages: DataFrame, array_expr: str, *request_cols: str
) -> DataFrame:
    return pages.selectExpr(
        "fetch_seq",
        "export_id",
        *request_cols,
        f"posexplode({array_expr}) AS (item_index, entry)",
    )


def flatten_members(pages: DataFrame) -> DataFrame:
    """Return one row per user entry."""
    return _explode_entries(pages, "members").selectExpr(
        *_POSITION_COLUMNS,
        "entry.id AS member_id",
        "entry.name",
        "entry.real_name",
        "entry.tz AS time_zone",
        "entry.profile.email",
        "entry.profile.image_512 AS image_url",
        "entry.is_deleted",
        "entry.is_admin",
        "entry.is_owner",
        "entry.is_primary_owner",
        "entry.is_bot",
    )


def flatten_channels(pages: DataFrame) -> DataFrame:
    """Return one row per channel entry, with its `member_ids` array."""
    return _explode_entries(pages, "channels").selectExpr(
        *_POSITION_COLUMNS,
        "entry.id AS channel_id",
        "entry.name",
        "entry.created AS created_epoch",
        "entry.creator AS creator_member_id",
        "entry.topic.value AS topic",
        "entry.topic.creator AS topic_creator_member_id",
        "entry.purpose.value AS purpose",
        "entry.purpose.creator AS purpose_creator_member_id",
        "entry.is_deleted",
        "entry.is_archived",
        "entry.is_general",
        "entry.is_member",
        "entry.members AS member_ids",
    )


def flatten_user_groups(pages: DataFrame) -> DataFrame:
    """Return one row per user group entry, with its `member_ids` and default `channel_ids` arrays."""
    return _explode_entries(pages, "usergroups").selectExpr(
        *_POSITION_COLUMNS,
        "entry.id AS user_group_id",
        "entry.name",
        "entry.description",
        "entry.handle",
        "entry.users AS member_ids",
        "entry.prefs.channels AS channel_ids",
    )


def _explode_links(
    entries: DataFrame, parent_key: str, array_col: str, child_key: str
) -> DataFrame:
    return entries.filter(f"{parent_key} IS NOT NULL").selectExpr(
        f"explode({array_col}) AS {child_key}", parent_key
    )


def explode_channel_members(pages: DataFrame) -> DataFrame:
    """Explode each channel's members into rows, keeping duplicates and nulls."""
    return _explode_links(
        flatten_channels(pages), "channel_id", "member_ids", "member_id"
    )


def explode_group_members(pages: DataFrame) -> DataFrame:
    """Explode each group's members into rows, keeping duplicates and nulls."""
    return _explode_links(
        flatten_user_groups(pages), "user_group_id", "member_ids", "member_id"
    )


def explode_group_channels(pages: DataFrame) -> DataFrame:
    """Explode each group's default channels into rows, keeping duplicates and nulls."""
    return _explode_links(
        flatten_user_groups(pages), "user_group_id", "channel_ids", "channel_id"
    )


def group_rosters(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each group's distinct members and distinct default channels, excluding nulls."""
    users = explode_group_members(pages)
    channels = explode_group_channels(pages)
    return users.dropna().distinct(), channels.dropna().distinct()


def flatten_history_items(pages: DataFrame, content: Sequence[str] = ()) -> DataFrame:
    """Return one row per history item of any type. A null author or text defaults to ''.

    `content` may include `text` and `reactions`. Spark does not automatically prune the fields
    of an exploded array, so request only the required fields to avoid reading the rest.
    """
    fields = ", ".join(
        f"messages.`{name}`" for name in ("type", "ts", "user", *content)
    )
    return _explode_entries(pages, f"arrays_zip({fields})", "channel_id").selectExpr(
        *_POSITION_COLUMNS,
        "channel_id",
        "coalesce(entry.user, '') AS member_id",
        "entry.ts AS epoch_ts",
        "entry.type",
        *(_MESSAGE_CONTENT[name] for name in content),
    )


def flatten_messages(
    pages: DataFrame, content: Sequence[str] = ("text", "reactions")
) -> DataFrame:
    """Return one row per message entry, without deduplicating or validating timestamps."""
    return (
        flatten_history_items(pages, content)
        .filter(_is_type("type", "message"))
        .drop("type")
    )


def explode_reactions(
    messages: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per message, emoji and `reactor_id`, keeping the message's `passthrough_cols`.

    A null name or reactor defaults to '', because both are part of the reaction key.
    """
    return (
        messages.selectExpr(
            *passthrough_cols, "inline(reactions) AS (reaction_name, reactors)"
        )
        .selectExpr(
            *passthrough_cols, "reaction_name", "explode(reactors) AS reactor_id"
        )
        .fillna("", ["reaction_name", "reactor_id"])
    )


def _extract_stars(pages: DataFrame, condition: str) -> DataFrame:
    non_empty_pages = pages.filter("paging.count IS DISTINCT FROM 0")
    return (
        _explode_entries(non_empty_pages, "items", "member_id")
        .filter(condition)
        .selectExpr(
            *_POSITION_COLUMNS,
            "member_id",
            "entry.type AS star_type",
            "entry.channel AS channel_id",
            f"IF({_IS_CHANNEL_STAR}, NULL, entry.message.ts) AS epoch_ts",
            f"IF({_IS_CHANNEL_STAR}, NULL, entry.message.user) AS message_member_id",
        )
    )


def channel_stars(pages: DataFrame) -> DataFrame:
    """Return starred channels, with a null message timestamp and author."""
    return _extract_stars(pages, _IS_CHANNEL_STAR)


def message_stars(pages: DataFrame) -> DataFrame:
    """Return starred messages with their timestamp and author."""
    return _extract_stars(pages, _IS_MESSAGE_STAR)


def flatten_stars(pages: DataFrame) -> DataFrame:
    """Extract starred channels and messages in one pass, dropping files and other item types."""
    return _extract_stars(pages, f"{_IS_CHANNEL_STAR} OR ({_IS_MESSAGE_STAR})")
