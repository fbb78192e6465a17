"""Reports on message activity over time. Messages without a valid timestamp are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatmart.functions.calendar import (
    DEFAULT_FISCAL_OFFSET,
    clock_attributes,
    weekday_name,
)
from chatmart.functions.epochs import (
    DAY,
    HOUR,
    date_key,
    month_key,
    month_number,
    with_valid_time,
    utc_timestamp,
)
from chatmart.operators.enrich import (
    channel_names,
    conform_to_dimension,
    with_author_kind,
)
from chatmart.operators.joins import lookup_join
from chatmart.operators.messages import filter_authored, with_reaction_count
from chatmart.schemas import UNKNOWN
from chatmart.scratch import checkpoint
from chatmart.warehouse.dimensions import (
    days_spanned,
    time_dimension,
    with_fiscal,
    with_holidays,
)

_AUTHOR_KINDS = ("human", "bot", "unknown")
# Match Area/Location names the JVM can resolve, excluding `SystemV/...` ids, which are not IANA zones.
_IS_IANA_ZONE = """time_zone LIKE '%/%' AND time_zone NOT LIKE 'SystemV/%'
    AND try_make_timestamp(2000, 1, 1, 0, 0, 0, time_zone) IS NOT NULL"""


def channel_daily_activity(
    messages: DataFrame, reactions: DataFrame, members: DataFrame, channels: DataFrame
) -> DataFrame:
    """Count messages, authors and reactions per channel and day. Unmatched ids are grouped as `Unknown`."""
    by_author = (
        with_reaction_count(with_valid_time(messages), reactions)
        .groupBy("channel_id", "member_id", "day")
        .agg(F.expr("count(*) AS messages"), F.expr("sum(reactions) AS reactions"))
    )
    facts = conform_to_dimension(
        conform_to_dimension(by_author, members, "member_id"), channels, "channel_id"
    )
    daily = facts.groupBy("channel_id", "day").agg(
        F.expr("sum(messages) AS messages"),
        F.expr("count(DISTINCT member_id) AS authors"),
        F.expr("sum(reactions) AS reactions"),
    )
    return with_fiscal(
        lookup_join(daily, channel_names(channels), "channel_id"), "day"
    ).select(
        "channel_id",
        date_key().alias("date_key"),
        F.expr(
            f"IF(channel_id = '{UNKNOWN}', channel_id, channel_name) AS channel_name"
        ),
        weekday_name("dayofweek(day)").alias("day_of_week"),
        "fiscal_year",
        "messages",
        "authors",
        "reactions",
    )


def weekday_hour_grid(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Count messages by author kind for each of the week's 168 UTC hours, including empty hours."""
    message_hours = with_valid_time(messages).selectExpr(
        "member_id", f"(dayofweek(day) - 1) * 24 + second % {DAY} DIV {HOUR} AS cell"
    )
    hour_spine = messages.sparkSession.range(0, 7 * 24, 1, numPartitions=1).toDF("cell")
    count_exprs = {
        f"{kind}_messages": f"count_if(author_kind = '{kind}')"
        for kind in _AUTHOR_KINDS
    }
    count_exprs = {"messages": "count(author_kind)", **count_exprs}
    return (
        with_author_kind(message_hours, members)
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("cell")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
        .select(
            weekday_name("CAST(cell DIV 24 + 1 AS INT)").alias("day_of_week"),
            clock_attributes(f"cell % 24 * {HOUR}")["military_hour"].alias(
                "military_hour"
            ),
            *count_exprs,
        )
    )


def clock_activity(messages: DataFrame) -> DataFrame:
    """Return the time dimension with the message count for each second of the UTC day."""
    counts = (
        with_valid_time(messages)
        .groupBy(F.expr(f"CAST(second % {DAY} AS INT) AS time_key"))
        .agg(F.expr("count(*) AS messages"))
    )
    time_dim = time_dimension(messages.sparkSession)
    # Safe to broadcast: both sides have at most 86,400 rows.
    return time_dim.join(F.broadcast(counts), "time_key", "left").fillna(
        {"messages": 0}
    )


def local_time_activity(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Count messages by author time zone and local hour, falling back to UTC for `Unknown` zones."""
    member_zones = members.filter(_IS_IANA_ZONE).select("member_id", "time_zone")
    author_zone = F.expr("coalesce(time_zone, 'UTC')")
    return (
        lookup_join(with_valid_time(messages), member_zones, "member_id")
        .withColumn(
            "local",
            F.convert_timezone(F.lit("UTC"), author_zone, utc_timestamp("second")),
        )
        .fillna({"time_zone": UNKNOWN})
        .groupBy("time_zone", F.expr("hour(local) AS local_hour"))
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(weekday(local) >= 5) AS weekend_messages"),
            F.expr("count(DISTINCT nullif(member_id, '')) AS authors"),
        )
    )


def fiscal_rollup(
    messages: DataFrame, offset: int = DEFAULT_FISCAL_OFFSET
) -> DataFrame:
    """Aggregate activity by fiscal month, with subtotals (labelled 0) and a grand total (`All`).

    Distinct counts are exact at every level. Messages are pre-aggregated by (month, author) and
    (month, channel), so the rollup never expands individual message rows.
    """
    message_months = with_valid_time(messages).selectExpr(
        "trunc(day, 'month') AS month", "member_id", "channel_id"
    )
    monthly_counts = message_months.groupingSets(
        [("month", "member_id"), ("month", "channel_id")], *message_months.columns
    ).agg(F.expr("count(*) AS messages"))
    return (
        with_fiscal(monthly_counts, "month", offset)
        .rollup("fiscal_year", "fiscal_quarter", "fiscal_month")
        .agg(
            F.expr("sum(IF(channel_id IS NULL, 0, messages)) AS messages"),
            F.expr("count(DISTINCT nullif(member_id, '')) AS authors"),
            F.expr("count(DISTINCT channel_id) AS channels"),
        )
        .filter("messages > 0")
        .fillna({"fiscal_year": "All", "fiscal_quarter": 0, "fiscal_month": 0})
    )


def holiday_activity(messages: DataFrame) -> DataFrame:
    """Count messages on each holiday and on the same weekday one week before and one week after."""
    daily = checkpoint(
        with_valid_time(messages).groupBy("day").agg(F.expr("count(*) AS messages"))
    )
    weekly_comparison = (
        daily.selectExpr("*", "explode(array(-7, 0, 7)) AS distance")
        .groupBy(F.expr("date_sub(day, distance) AS day"))
        .agg(
            F.expr("sum(IF(distance = 0, messages, 0)) AS messages"),
            F.expr("sum(IF(distance = -7, messages, 0)) AS week_before"),
            F.expr("sum(IF(distance = 7, messages, 0)) AS week_after"),
        )
    )
    holidays = with_holidays(days_spanned(daily), "day").filter(
        "holiday_text IS NOT NULL"
    )
    return (
        holidays.join(weekly_comparison, "day", "left")
        .select(
            date_key().alias("date_key"), "holiday_text", *weekly_comparison.columns[1:]
        )
        .fillna(0)
    )


def rolling_active_members(
    messages: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact distinct author counts per day for each trailing window in `window_days`.

    Each author is attributed to their most recent active day until they post again, which turns
    distinct counts into sums. The window function processes one row per member and active day.
    """
    next_active_day = F.lead("day").over(Window.partitionBy("member_id").orderBy("day"))
    intervals = checkpoint(
        filter_authored(with_valid_time(messages))
        .select("member_id", "day")
        .distinct()
        .withColumn(
            "lasts",
            F.least(F.datediff(next_active_day, "day"), F.lit(max(window_days))),
        )
        .groupBy("day", "lasts")
        .agg(F.expr("count(*) AS members"))
    )
    active_counts = (
        intervals.selectExpr("*", "explode(sequence(0, lasts - 1)) AS age")
        .groupBy(F.expr("date_add(day, age) AS day"))
        .agg(
            *(
                F.expr(f"sum(IF(age < {days}, members, 0)) AS active_{days}d")
                for days in window_days
            )
        )
    )
    return (
        days_spanned(intervals)
        .join(active_counts, "day", "left")
        .select(date_key().alias("date_key"), *active_counts.columns[1:])
        .fillna(0)
    )


def cohort_retention(messages: DataFrame) -> DataFrame:
    """Compute monthly author retention, with cohorts defined by the month of each author's first post.

    Both window functions process at most one row per month in each partition.
    """
    months_since = month_number("month_key") - month_number("cohort_month")
    return (
        filter_authored(with_valid_time(messages))
        .select("member_id", month_key().alias("month_key"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month_key").over(Window.partitionBy("member_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.expr("count(*) AS active_members"))
        .withColumn(
            "cohort_size",
            F.max("active_members").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.expr("active_members / cohort_size"))
    )
