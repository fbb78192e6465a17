"""Generate the date dimension (one row per day) and time dimension (one row per second of the day)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart.functions import calendar
from chatmart.functions.calendar import DEFAULT_FISCAL_OFFSET, US_HOLIDAYS, Holiday
from chatmart.functions.epochs import DAY, with_valid_time

DEFAULT_YEARS = range(2014, 2017)


def date_dimension(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build the base date dimension from `start` (inclusive) to `end` (exclusive)."""
    offsets_df = spark.range(0, (end - start).days, 1, numPartitions=1)
    dates_df = offsets_df.selectExpr(
        f"date_add(DATE '{start.isoformat()}', CAST(id AS INT)) AS _day"
    )
    return dates_df.withColumns(calendar.date_attributes("_day")).drop("_day")


def with_holidays(
    df: DataFrame, date_col: str, holidays: Sequence[Holiday] = US_HOLIDAYS
) -> DataFrame:
    """Add a `holiday_text` column derived from `date_col`."""
    return df.withColumn("holiday_text", calendar.holiday_text(date_col, holidays))


def with_fiscal(
    df: DataFrame, date_col: str, offset: int | str = DEFAULT_FISCAL_OFFSET
) -> DataFrame:
    """Add fiscal month, quarter and year columns derived from `date_col`."""
    return df.withColumns(calendar.fiscal_attributes(date_col, offset))


def calendar_for_years(spark: SparkSession, years: range) -> DataFrame:
    """Build the base date dimension for a range of years."""
    return date_dimension(spark, date(years.start, 1, 1), date(years.stop, 1, 1))


def full_calendar(
    spark: SparkSession,
    years: range = DEFAULT_YEARS,
    fiscal_offset: int = DEFAULT_FISCAL_OFFSET,
) -> DataFrame:
    """Build the date dimension as stored in the warehouse, including holiday and fiscal columns."""
    return with_fiscal(
        with_holidays(calendar_for_years(spark, years), "date"), "date", fiscal_offset
    )


def time_dimension(spark: SparkSession) -> DataFrame:
    """Build the time dimension. Its keys are zero-based to match the fact tables."""
    seconds_df = spark.range(0, DAY, 1, numPartitions=1)
    return seconds_df.withColumns(calendar.clock_attributes("id")).drop("id")


def date_bounds(df: DataFrame, date_col: str) -> tuple[date, date] | None:
    """Return the minimum and maximum of `date_col`, or None if it has no non-null values."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return None if min_date is None else (min_date, max_date)


def days_spanned(df: DataFrame, date_col: str = "day") -> DataFrame:
    """Build a date spine over the range of `date_col`. Valid timestamps span fewer than 116,000 days."""
    bounds_df = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    offsets_df = bounds_df.selectExpr(
        "first", "explode(sequence(0, datediff(last, first))) AS offset"
    )
    return offsets_df.selectExpr(f"date_add(first, offset) AS {date_col}")


def years_covering(messages_df: DataFrame, years: range = DEFAULT_YEARS) -> range:
    """Extend `years` to a contiguous range that covers every message with a valid timestamp."""
    bounds = date_bounds(with_valid_time(messages_df), "day")
    if bounds is None:
        return years
    return range(min(bounds[0].year, years.start), max(bounds[1].year + 1, years.stop))
