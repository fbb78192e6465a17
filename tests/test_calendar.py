from datetime import date, datetime, timedelta

import pytest

from chatmart import schemas
from chatmart.functions.calendar import Holiday
from chatmart.functions.epochs import with_epoch_keys
from chatmart.warehouse import dimensions
from tests.support import multiset, make_df, collect_rows


def test_calendar_attributes_for_known_dates(spark):
    dates_df = dimensions.full_calendar(spark, range(1982, 2017))
    columns = "day_suffix day_of_week dow_in_month week_of_year week_of_month fiscal_year holiday_text"
    actual = {
        row[0]: row[1:] for row in collect_rows(dates_df, "date_key", *columns.split())
    }

    assert dates_df.dtypes == list(schemas.DATES.columns.items())
    assert actual[19820118] == ("18th", "Monday", 3, 4, 4, "FY 81/82", None)
    assert actual[19830117] == (
        "17th",
        "Monday",
        3,
        4,
        4,
        "FY 82/83",
        "Martin Luther King Jr Day",
    )
    assert actual[19991001] == ("1st", "Friday", 1, 40, 1, "FY 99/00", None)
    assert actual[20001231] == ("31st", "Sunday", 5, 54, 6, "FY 00/01", None)
    assert actual[20140526] == ("26th", "Monday", 4, 22, 5, "FY 13/14", "Memorial Day")
    assert actual[20141104] == ("4th", "Tuesday", 1, 45, 2, "FY 14/15", "Election Day")
    assert actual[20141111] == ("11th", "Tuesday", 2, 46, 3, "FY 14/15", None)
    assert actual[20141127] == (
        "27th",
        "Thursday",
        4,
        48,
        5,
        "FY 14/15",
        "Thanksgiving Day",
    )
    assert actual[20160229] == ("29th", "Monday", 5, 10, 5, "FY 15/16", None)
    assert actual[20161108] == ("8th", "Tuesday", 2, 46, 2, "FY 16/17", "Election Day")


def test_default_calendar_has_three_years_of_fourteen_holidays(spark):
    counts = dimensions.full_calendar(spark).selectExpr(
        "count(*)", "count(holiday_text)"
    )
    assert collect_rows(counts) == multiset((1096, 42))


@pytest.mark.parametrize("offset", [3, 0, -3, 11, -11, 12])
def test_fiscal_periods_match_iterative_reference(spark, offset):
    dates_df = dimensions.with_fiscal(
        dimensions.calendar_for_years(spark, range(1998, 2002)), "date", offset
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(dates_df, "date", "fiscal_month", "fiscal_year")
    }

    fy_start = None
    for day in (date(1997, 1, 1) + timedelta(days=n) for n in range(5 * 365)):
        if day.day == 1 and day.month == -offset % 12 + 1:
            fy_start = day
        if day.year >= 1998:
            fiscal_month = (
                (day.year - fy_start.year) * 12 + day.month - fy_start.month + 1
            )
            assert actual[day] == (
                fiscal_month,
                f"FY {fy_start:%y}/{fy_start.replace(fy_start.year + 1):%y}",
            )


def test_later_holiday_rule_takes_precedence(spark):
    dates_df = dimensions.date_dimension(spark, date(2016, 5, 1), date(2016, 5, 3))
    rules = [Holiday("May Day", 5, 1), Holiday("Picnic", 5, 1, "Sunday")]
    labelled_df = dimensions.with_holidays(dates_df, "date", rules)
    assert collect_rows(labelled_df, "day", "holiday_text") == multiset(
        (1, "Picnic"), (2, None)
    )


def test_time_dimension_covers_every_second_of_the_day(spark):
    def build_expected_row(second: int) -> tuple:
        t = datetime.min + timedelta(seconds=second)
        hour = f"{t:%I}" if t.hour else "00"
        return (
            second,
            f"{t:%T}",
            hour,
            f"{t:%H}",
            f"{t:%M}",
            f"{t:%S}",
            f"{t:%p}",
            f"{t:%I:%M:%S %p}",
        )

    times_df = dimensions.time_dimension(spark)
    assert times_df.dtypes == list(schemas.TIMES.columns.items())
    assert collect_rows(times_df) == multiset(*map(build_expected_row, range(86_400)))


def test_epoch_keys_truncate_fractional_seconds_and_use_utc(spark):
    expected = multiset(
        ("1451606399.999999", datetime(2015, 12, 31, 23, 59, 59), 20151231, 86399),
        ("1451606400", datetime(2016, 1, 1), 20160101, 0),
        ("1457836200.000001", datetime(2016, 3, 13, 2, 30), 20160313, 9000),
        ("2147483648.000000", datetime(2038, 1, 19, 3, 14, 8), 20380119, 11648),
        *(
            (invalid, None, None, None)
            for invalid in ("junk", "", None, "1.5\n", " 1", "-1", "1.", "1e9")
        ),
    )
    epochs_df = make_df(spark, "epoch string", [row[:1] for row in expected])
    assert collect_rows(with_epoch_keys(epochs_df, "epoch")) == expected
