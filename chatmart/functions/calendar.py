"""Calendar, holiday, fiscal and time-of-day attributes, each derived from a single date or second."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatmart.functions.epochs import date_key

# English labels, in the order of Spark's `dayofweek`, `month` and `quarter`.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
QUARTERS = ("First", "Second", "Third", "Fourth")

# Months added to the calendar month to get the fiscal month: 3 starts the year in October.
DEFAULT_FISCAL_OFFSET = 3


@dataclass(frozen=True)
class Holiday:
    """An annual holiday on `day` of `month`, or on the first `weekday` on or after that date."""

    name: str
    month: int
    day: int
    weekday: str | None = None
    since: int = 1

    def falls_on(self, date_col: str) -> Column:
        condition = (
            f"month({date_col}) = {self.month} AND year({date_col}) >= {self.since}"
        )
        if self.weekday is None:
            return F.expr(f"{condition} AND dayofmonth({date_col}) = {self.day}")
        return F.expr(
            f"{condition} AND dayofmonth({date_col}) BETWEEN {self.day} AND {self.day + 6}"
            f" AND dayofweek({date_col}) = {WEEKDAYS.index(self.weekday) + 1}"
        )


# United States holidays and observances. Dates are not shifted when they fall on a weekend.
US_HOLIDAYS = (
    Holiday("New Year's Day", 1, 1),
    Holiday("Martin Luther King Jr Day", 1, 15, "Monday", since=1983),
    Holiday("Valentine's Day", 2, 14),
    Holiday("President's Day", 2, 15, "Monday"),
    Holiday("Saint Patrick's Day", 3, 17),
    Holiday("Mother's Day", 5, 8, "Sunday"),
    Holiday("Memorial Day", 5, 25, "Monday"),
    Holiday("Father's Day", 6, 15, "Sunday"),
    Holiday("Independence Day", 7, 4),
    Holiday("Labor Day", 9, 1, "Monday"),
    Holiday("Halloween", 10, 31),
    Holiday("Election Day", 11, 2, "Tuesday"),
    Holiday("Thanksgiving Day", 11, 22, "Thursday"),
    Holiday("Christmas Day", 12, 25),
)


def _label_at(position: str, labels: Sequence[str]) -> Column:
    quoted = ", ".join(f"'{label}'" for label in labels)
    return F.expr(f"elt({position}, {quoted})")


def _week_of_period(date_col: str, period: str) -> Column:
    """Return the non-ISO week number. Weeks start on Sunday and week 1 contains the period's first day."""
    start = f"trunc({date_col}, '{period}')"
    return F.expr(
        f"CAST((datediff({date_col}, {start}) + dayofweek({start}) + 6) DIV 7 AS INT)"
    )


def weekday_name(weekday_col: str) -> Column:
    """Return the English name of a weekday number, with Sunday as 1."""
    return _label_at(weekday_col, WEEKDAYS)


def date_attributes(date_col: str) -> dict[str, Column]:
    """Return the standard calendar columns for a date."""
    day_of_month = f"dayofmonth({date_col})"
    ordinal_suffix = (
        f"CASE WHEN {day_of_month} IN (1, 21, 31) THEN 'st' WHEN {day_of_month} IN (2, 22) THEN 'nd'"
        f" WHEN {day_of_month} IN (3, 23) THEN 'rd' ELSE 'th' END"
    )
    return {
        "date_key": date_key(date_col),
        "date": F.expr(date_col),
        "day": F.expr(day_of_month),
        "day_suffix": F.expr(f"concat({day_of_month}, {ordinal_suffix})"),
        "day_of_week": weekday_name(f"dayofweek({date_col})"),
        "dow_in_month": F.expr(f"CAST(({day_of_month} + 6) DIV 7 AS INT)"),
        "day_of_year": F.expr(f"dayofyear({date_col})"),
        "week_of_year": _week_of_period(date_col, "year"),
        "week_of_month": _week_of_period(date_col, "month"),
        "month": F.expr(f"month({date_col})"),
        "month_name": _label_at(f"month({date_col})", MONTHS),
        "quarter": F.expr(f"quarter({date_col})"),
        "quarter_name": _label_at(f"quarter({date_col})", QUARTERS),
        "year": F.expr(f"year({date_col})"),
        "standard_date": F.expr(
            f"format_string('%02d/%02d/%04d', month({date_col}), {day_of_month}, year({date_col}))"
        ),
    }


def holiday_text(date_col: str, holidays: Sequence[Holiday] = US_HOLIDAYS) -> Column:
    """Return the holiday name for a date, or null. The last matching rule takes precedence."""
    names = [
        F.when(holiday.falls_on(date_col), holiday.name)
        for holiday in reversed(holidays)
    ]
    return F.coalesce(*names, F.expr("CAST(NULL AS STRING)"))


def fiscal_attributes(
    date_col: str, offset: int | str = DEFAULT_FISCAL_OFFSET
) -> dict[str, Column]:
    """Return the fiscal columns for a date. `offset` is in months, as an integer or a column name.

    A fiscal year is labeled with its starting calendar year and the next, e.g. `FY 14/15`.
    """
    shifted_date = f"add_months({date_col}, {offset})"
    start_year = (
        f"(year({date_col}) - IF(month({shifted_date}) > month({date_col}), 1, 0))"
    )
    return {
        "fiscal_month": F.expr(f"month({shifted_date})"),
        "fiscal_quarter": F.expr(f"quarter({shifted_date})"),
        "fiscal_quarter_name": _label_at(f"quarter({shifted_date})", QUARTERS),
        "fiscal_year": F.expr(
            f"concat('FY ', lpad({start_year} % 100, 2, '0'), '/', lpad(({start_year} + 1) % 100, 2, '0'))"
        ),
    }


def clock_attributes(second_of_day: str) -> dict[str, Column]:
    """Return the time dimension columns for a second of the day, from 0 to 86399."""

    def zero_pad(expr: str) -> str:
        return f"lpad({expr}, 2, '0')"

    hour = f"({second_of_day}) DIV 3600"
    minutes = zero_pad(f"({second_of_day}) DIV 60 % 60")
    seconds = zero_pad(f"({second_of_day}) % 60")
    am_pm = f"IF({hour} < 12, 'AM', 'PM')"
    hour_12 = zero_pad(f"({hour} + 11) % 12 + 1")
    return {
        "time_key": F.expr(f"CAST({second_of_day} AS INT)"),
        "time": F.expr(f"concat_ws(':', {zero_pad(hour)}, {minutes}, {seconds})"),
        # Unlike `standard_time`, this column shows the hour after midnight as 00.
        "hour": F.expr(f"IF({hour} = 0, '00', {hour_12})"),
        "military_hour": F.expr(zero_pad(hour)),
        "minute": F.expr(minutes),
        "second": F.expr(seconds),
        "am_pm": F.expr(am_pm),
        "standard_time": F.expr(
            f"concat({hour_12}, ':', {minutes}, ':', {seconds}, ' ', {am_pm})"
        ),
    }
