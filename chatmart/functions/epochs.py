"""Validation and conversion of message epoch timestamps.

A message timestamp is a string of UTC epoch seconds with up to six decimal places. It stays a
string in keys and is cast to an exact decimal, never a double, for time calculations. All
functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
LAST_VALID_SECOND = 9_999_999_999

Epoch = int | Decimal

_FIRST_TEN_DIGIT_SECOND = 1_000_000_000
_DAY_ZERO = date(1970, 1, 1)
_TIME_ZERO = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Anchor with `\z` because `$` would also accept a trailing newline.
_VALID_EPOCH_PATTERN = r"\A[0-9]{1,10}(?:[.][0-9]{1,6})?\z"


def _is_valid(epoch_col: str) -> str:
    return f"CAST({epoch_col} AS STRING) RLIKE r'{_VALID_EPOCH_PATTERN}'"


def _whole_seconds(epoch_col: str) -> str:
    return f"try_cast(substring_index(CAST({epoch_col} AS STRING), '.', 1) AS BIGINT)"


def _exact_value(epoch_col: str) -> str:
    return f"try_cast({epoch_col} AS DECIMAL(16,6))"


def _utc_date(epoch_seconds: str) -> str:
    return f"date_from_unix_date(try_cast({epoch_seconds} DIV {DAY} AS INT))"


def _utc_timestamp(epoch_seconds: str) -> str:
    return f"timestampadd(SECOND, {epoch_seconds}, {_TIME_ZERO})"


def _date_key(date_col: str) -> str:
    return (
        f"year({date_col}) * 10000 + month({date_col}) * 100 + dayofmonth({date_col})"
    )


def is_valid_epoch(epoch_col: str = "epoch_ts") -> Column:
    """Return whether the value is a valid epoch. Null input yields false rather than null."""
    return F.expr(f"{epoch_col} IS NOT NULL AND {_is_valid(epoch_col)}")


def epoch_value(epoch_col: str = "epoch_ts") -> Column:
    """Parse an epoch as an exact decimal, returning null if it is invalid."""
    return F.expr(f"IF({_is_valid(epoch_col)}, {_exact_value(epoch_col)}, NULL)")


def epoch_bound(bound: Epoch) -> Column:
    """Return a load window bound as a literal of the decimal type used in the load log."""
    return F.lit(Decimal(bound)).cast("decimal(20,6)")


def in_window(
    oldest: Epoch | Column, latest: Epoch | Column, epoch_col: str = "epoch_ts"
) -> Column:
    """Return whether the epoch is valid and in `(oldest, latest]`, so adjacent windows do not overlap."""
    event_time = F.expr(_exact_value(epoch_col))
    in_range = (
        (event_time > oldest) & (event_time <= latest) & is_valid_epoch(epoch_col)
    )
    if (
        isinstance(oldest, Column)
        or not _FIRST_TEN_DIGIT_SECOND <= oldest <= latest < LAST_VALID_SECOND
    ):
        return in_range
    # Ten-digit epochs sort correctly as strings, so push down a string range to skip Parquet row groups.
    return (
        F.expr(f"{epoch_col} >= '{int(oldest)}' AND {epoch_col} < '{int(latest) + 1}'")
        & in_range
    )


def epoch_month(epoch_col: str = "epoch_ts") -> Column:
    """Return a message's month partition key as yyyymm, or 0 if the epoch is invalid."""
    return F.when(
        is_valid_epoch(epoch_col), month_key(_utc_date(_whole_seconds(epoch_col)))
    ).otherwise(0)


def months_spanned(start_col: str, end_col: str) -> Column:
    """Return the yyyymm keys from one valid epoch to a later one, inclusive."""
    start, end = (
        f"trunc({_utc_date(epoch_col)}, 'month')" for epoch_col in (start_col, end_col)
    )
    return F.expr(
        f"transform(sequence({start}, {end}, INTERVAL 1 MONTH), day -> year(day) * 100 + month(day))"
    )


def utc_timestamp(epoch_seconds: str) -> Column:
    """Convert whole epoch seconds to a UTC TIMESTAMP_NTZ."""
    return F.expr(_utc_timestamp(epoch_seconds))


def utc_now() -> Column:
    """Return the current UTC time as a TIMESTAMP_NTZ."""
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros(current_timestamp()), {_TIME_ZERO})"
    )


def epoch_of(timestamp_col: str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to exact decimal epoch seconds."""
    return F.expr(f"CAST({timestamp_col} - {_TIME_ZERO} AS DECIMAL(20,6))")


def date_key(date_col: str = "day") -> Column:
    """Convert a date to an integer yyyymmdd key."""
    return F.expr(_date_key(date_col))


def month_key(date_col: str = "day") -> Column:
    """Convert a date to an integer yyyymm key."""
    return F.expr(f"year({date_col}) * 100 + month({date_col})")


def month_number(key: str = "month_key") -> Column:
    """Convert a yyyymm key to a month index, so that consecutive months differ by one."""
    return F.expr(f"CAST({key} DIV 100 * 12 + {key} % 100 AS INT)")


def epoch_keys_sql(epoch_col: str, timestamp_col: str) -> list[str]:
    """Return SQL for a whole-second timestamp, `date_key` and `time_key`, all null for an invalid epoch."""
    epoch_seconds = f"IF({_is_valid(epoch_col)}, {_whole_seconds(epoch_col)}, NULL)"
    return [
        f"{_utc_timestamp(epoch_seconds)} AS {timestamp_col}",
        f"{_date_key(_utc_date(epoch_seconds))} AS date_key",
        f"CAST({epoch_seconds} % {DAY} AS INT) AS time_key",
    ]


def with_epoch_keys(
    df: DataFrame, epoch_col: str, timestamp_col: str = "event_ts"
) -> DataFrame:
    """Add a timestamp column and the date and time dimension keys derived from `epoch_col`."""
    return df.selectExpr("*", *epoch_keys_sql(epoch_col, timestamp_col))


def with_valid_time(messages: DataFrame) -> DataFrame:
    """Filter to messages with a valid epoch and add the exact `time`, whole `second` and UTC `day`."""
    epoch_seconds = _whole_seconds("epoch_ts")
    return messages.filter(is_valid_epoch()).selectExpr(
        "*",
        f"{_exact_value('epoch_ts')} AS time",
        f"{epoch_seconds} AS second",
        f"{_utc_date(epoch_seconds)} AS day",
    )


def midnight_epoch(day: date) -> int:
    """Return the epoch seconds at the start of a UTC day."""
    return (day - _DAY_ZERO).days * DAY


def months_between(oldest: Epoch, latest: Epoch) -> list[int]:
    """Return the yyyymm keys that a window spans, clamping its bounds to the valid epoch range."""

    def to_month_index(bound: Epoch) -> int:
        day = _DAY_ZERO + timedelta(
            days=min(max(int(bound), 0), LAST_VALID_SECOND) // DAY
        )
        return day.year * 12 + day.month - 1

    return [
        month // 12 * 100 + month % 12 + 1
        for month in range(to_month_index(oldest), to_month_index(latest) + 1)
    ]
