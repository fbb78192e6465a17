"""Summary tables that stay exact with late-arriving and duplicate rows.

Each summary has a narrow state table (`ledger`) with one row per record processed so far. Each
batch appends its new records to that table and recomputes the aggregates for the affected days.
Recomputing rather than incrementing makes batch replays idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chatmart.functions.epochs import month_key, with_valid_time, utc_timestamp
from chatmart.operators.flatten import flatten_messages, list_length
from chatmart.operators.messages import filter_authored
from chatmart.operators.responses import filter_successful
from chatmart.operators.sessions import (
    aggregate_active_slots,
    merge_slots_into_sessions,
)
from chatmart.schemas import MESSAGE_KEY, TableSpec, typed
from chatmart.scratch import stage
from chatmart.sources.tables import MONTH, Table
from chatmart.streaming.feeds import for_each_batch


@dataclass(frozen=True)
class DailySummary:
    """A summary whose rows each fall within one UTC day. Both of its tables have a `day` column."""

    ledger: TableSpec
    totals: TableSpec
    entries_of: Callable[[DataFrame], DataFrame]
    count: Callable[[DataFrame], DataFrame]

    def writer(self, stream: DataFrame, root: str) -> DataStreamWriter:
        """Return a stream writer that incrementally updates the summary under `root`."""
        records = self.entries_of(stream).select(*self.ledger.columns)
        return for_each_batch(records, lambda batch: self._add(batch, root))

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        return Table(spark, root, self.totals).read().drop(MONTH)

    def _add(self, batch: DataFrame, root: str) -> None:
        state_table = Table(batch.sparkSession, root, self.ledger)
        totals_table = Table(batch.sparkSession, root, self.totals)
        totals_table.recover()
        records = stage(batch.withColumn(MONTH, month_key()))
        affected_days = records.select("day", MONTH).distinct().collect()
        if not affected_days:
            return
        months = {row[MONTH] for row in affected_days}
        days_sql = ", ".join(f"DATE '{row.day}'" for row in affected_days)
        is_affected_day = F.expr(f"day IN ({days_sql})")
        state_table.append_absent(
            records, among=state_table.read(months).filter(is_affected_day)
        )
        recomputed_df = self.count(
            state_table.read(months).filter(is_affected_day)
        ).withColumn(MONTH, month_key())
        unchanged_df = totals_table.read(months).filter(~is_affected_day)
        totals_table.replace_months(
            unchanged_df.union(recomputed_df.select(*unchanged_df.columns))
        )


def _aggregate_channel_days(messages: DataFrame) -> DataFrame:
    return messages.groupBy("channel_id", "day").agg(
        F.expr("count(*) AS messages"),
        utc_timestamp("min(second)").alias("first_at"),
        utc_timestamp("max(second)").alias("last_at"),
    )


def _extract_fetches(pages: DataFrame) -> DataFrame:
    return pages.withColumn("items", list_length("messages")).selectExpr(
        "fetch_seq",
        "fetched_at",
        "CAST(fetched_at AS DATE) AS day",
        "ok IS NOT TRUE AS failed",
        "ok IS NOT TRUE AND error <=> 'ratelimited' AS limited",
        "IF(ok, items, 0) AS items",
    )


def _aggregate_fetch_windows(fetches: DataFrame) -> DataFrame:
    window_start = F.window("fetched_at", "10 minutes").start.alias("window_start")
    return fetches.groupBy("day", window_start).agg(
        F.expr("count(*) AS responses"),
        F.expr("count_if(failed) AS failures"),
        F.expr("count_if(limited) AS rate_limited"),
        F.expr("sum(items) AS item_count"),
    )


# Distinct message counts per channel and day, computed from history pages.
CHANNEL_DAYS = DailySummary(
    ledger=TableSpec(
        "seen_messages",
        {**typed("string", *MESSAGE_KEY), "second": "bigint", "day": "date"},
        key=MESSAGE_KEY,
        monthly=True,
    ),
    totals=TableSpec(
        "channel_days",
        {
            "channel_id": "string",
            "day": "date",
            "messages": "bigint",
            **typed("timestamp_ntz", "first_at", "last_at"),
        },
        monthly=True,
    ),
    entries_of=lambda pages: with_valid_time(
        flatten_messages(filter_successful(pages), content=())
    ),
    count=_aggregate_channel_days,
)

# Request, failure and rate-limit counts per ten-minute window, computed from history pages.
FETCH_HEALTH = DailySummary(
    ledger=TableSpec(
        "seen_fetches",
        {
            "fetch_seq": "bigint",
            "fetched_at": "timestamp_ntz",
            "day": "date",
            **typed("boolean", "failed", "limited"),
            "items": "int",
        },
        key=("fetch_seq",),
        monthly=True,
    ),
    totals=TableSpec(
        "fetch_windows",
        {
            "day": "date",
            "window_start": "timestamp_ntz",
            **typed("bigint", "responses", "failures", "rate_limited", "item_count"),
        },
        monthly=True,
    ),
    entries_of=_extract_fetches,
    count=_aggregate_fetch_windows,
)

# Active 30-minute slots per member, computed from messages. `member_sessions` merges them into sessions.
MEMBER_SLOTS = DailySummary(
    ledger=TableSpec(
        "seen_posts",
        {
            "message_id": "bigint",
            "member_id": "string",
            "second": "bigint",
            "day": "date",
        },
        key=("message_id",),
        monthly=True,
    ),
    totals=TableSpec(
        "member_slots",
        {
            "member_id": "string",
            "day": "date",
            **typed("bigint", "started", "ended", "messages"),
        },
        monthly=True,
    ),
    entries_of=lambda messages: filter_authored(with_valid_time(messages)),
    count=lambda posts: aggregate_active_slots(posts, "member_id", "day"),
)


def member_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Return each member's sessions so far, including those that are still open."""
    return merge_slots_into_sessions(
        MEMBER_SLOTS.read(spark, root), "member_id"
    ).select(
        "member_id",
        utc_timestamp("started").alias("started_at"),
        utc_timestamp("ended").alias("ended_at"),
        "messages",
    )
