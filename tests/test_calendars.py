"""Test date rolls against NumPy's business-day functions, and rule-based holidays against known dates."""

from datetime import date, timedelta

import numpy as np
import pytest

from counterweight.operators.calendars import Calendar, roll_dates, shift_date
from counterweight.operators.holiday_rules import build_standard_holidays
from counterweight.sources.schemas import SCHEMAS

HOLIDAYS = [
    date(2020, 5, 29),
    *(date(2020, 7, 20) + timedelta(n) for n in range(45)),
    date(2020, 12, 31),
]


@pytest.fixture(scope="module")
def holidays(spark):
    return spark.createDataFrame(
        [("X", day, None) for day in HOLIDAYS * 2], SCHEMAS["holidays"]
    )


@pytest.mark.parametrize("lag", [1, 3, 11])
def test_rolls_match_numpy_inside_and_outside_holiday_range(spark, holidays, lag):
    starts = (date(1901, 1, 1), date(2020, 4, 1), date(2250, 1, 1))
    days = [
        (name, start + timedelta(n))
        for name in ("X", "unlisted")
        for start in starts
        for n in range(330)
    ]
    conventions = {
        "f": "following",
        "p": "preceding",
        "m": "modified",
        "after": "later",
        "before": "earlier",
    }
    dates_df = spark.createDataFrame(days, "name STRING, day DATE")
    rolled_df = Calendar(holidays, lag=lag).roll(dates_df, "name", "day", **conventions)
    offsets = (
        (0, "following"),
        (0, "preceding"),
        (0, "modifiedfollowing"),
        (lag, "preceding"),
        (-lag, "following"),
    )
    rows = rolled_df.collect()
    assert len(rows) == len(days)
    for name, day, *actual in rows:
        holiday_dates = HOLIDAYS if name == "X" else []
        assert actual == [
            np.busday_offset(day, *offset, holidays=holiday_dates).item()
            for offset in offsets
        ]


def test_roll_by_tenor(spark, holidays):
    df = spark.createDataFrame([(date(2020, 4, 30), "1M")], "day DATE, tenor STRING")
    calendar = Calendar(holidays)
    conventions = ("modified", "unadjusted")
    end_dates = [
        roll_dates(df, calendar, "X", "day", "tenor", convention, "ends").first().ends
        for convention in conventions
    ]
    assert end_dates == [date(2020, 5, 28), date(2020, 5, 30)]


def test_shift_skips_long_holiday_period(holidays):
    assert shift_date(holidays, "X", date(2020, 9, 3), -2) == date(2020, 7, 16)
    assert shift_date(holidays, "X", date(2020, 7, 18), 1) == date(2020, 9, 3)


def test_standard_holidays(spark):
    rows = build_standard_holidays(spark).collect()

    def format_weekday_holidays(name, year):
        days = {
            day
            for calendar, day, _ in rows
            if calendar == name and day.year == year and day.weekday() < 5
        }
        return " ".join(f"{day:%m-%d}" for day in sorted(days))

    assert (
        format_weekday_holidays("US", 2021)
        == "01-01 01-18 02-15 05-31 07-05 09-06 10-11 11-11 11-25 12-24 12-31"
    )
    assert (
        format_weekday_holidays("USEXCH", 2022)
        == "01-17 02-21 04-15 05-30 06-20 07-04 09-05 11-24 12-26"
    )
    assert (
        format_weekday_holidays("USBOND", 2019)
        == "01-01 01-21 02-18 04-19 05-27 07-04 09-02 10-14 11-11 11-28 12-25"
    )
    assert (
        format_weekday_holidays("UK", 2020)
        == "01-01 04-10 04-13 05-08 05-25 08-31 12-25 12-28"
    )
    assert (
        format_weekday_holidays("UK", 2022)
        == "01-03 04-15 04-18 05-02 06-02 06-03 08-29 09-19 12-26 12-27"
    )
    assert (
        format_weekday_holidays("EURO", 2024) == "01-01 03-29 04-01 05-01 12-25 12-26"
    )
    easter_dates = {
        day + timedelta(2)
        for calendar, day, name in rows
        if (calendar, name) == ("UK", "Good Friday")
    }
    assert {
        date(1981, 4, 19),
        date(2008, 3, 23),
        date(2038, 4, 25),
        date(2049, 4, 18),
        date(2076, 4, 19),
    } <= easter_dates
