"""Rule-based holiday calendars for runs that do not provide a holiday table."""

from pyspark.sql import DataFrame, SparkSession

_MONDAY, _THURSDAY = 0, 3


def _fixed_date_expr(month: int, day: int) -> str:
    return f"make_date(year, {month}, {day})"


def _observed_date_expr(
    month: int, day: int, saturday_offset: int, sunday_offset: int
) -> str:
    """Build SQL for a fixed date, shifted by the given number of days when it falls on a weekend."""
    return f"date_add({_fixed_date_expr(month, day)}, array(0, 0, 0, 0, 0, {saturday_offset}, {sunday_offset})[weekday({_fixed_date_expr(month, day)})])"


def _weekday_on_or_after_expr(month: int, day: int, weekday: int) -> str:
    """Build SQL for the first occurrence of ``weekday`` on or after a date."""
    return f"date_add({_fixed_date_expr(month, day)}, pmod({weekday} - weekday({_fixed_date_expr(month, day)}), 7))"


def _if_year_expr(year_condition: str, date_expr: str) -> str:
    return f"IF(year {year_condition}, {date_expr}, NULL)"


_GOOD_FRIDAY = {"Good Friday": "date_sub(easter, 2)"}
_EASTER_HOLIDAYS = {**_GOOD_FRIDAY, "Easter Monday": "date_add(easter, 1)"}
_US_MARKET_HOLIDAYS = {
    "New Year's Day": _observed_date_expr(1, 1, 0, 1),
    "Martin Luther King Day": _if_year_expr(
        ">= 1983", _weekday_on_or_after_expr(1, 15, _MONDAY)
    ),
    "Presidents' Day": _weekday_on_or_after_expr(2, 15, _MONDAY),
    "Memorial Day": _weekday_on_or_after_expr(5, 25, _MONDAY),
    "Juneteenth": _if_year_expr(">= 2022", _observed_date_expr(6, 19, -1, 1)),
    "Independence Day": _observed_date_expr(7, 4, -1, 1),
    "Labor Day": _weekday_on_or_after_expr(9, 1, _MONDAY),
    "Thanksgiving": _weekday_on_or_after_expr(11, 22, _THURSDAY),
    "Christmas Day": _observed_date_expr(12, 25, -1, 1),
}
_US_BANK_HOLIDAYS = {
    **_US_MARKET_HOLIDAYS,
    "Columbus Day": _weekday_on_or_after_expr(10, 8, _MONDAY),
    "Veterans Day": _observed_date_expr(11, 11, 0, 1),
}

# Recurring holidays for US settlement, the US bond market, the New York Stock Exchange, London and TARGET.
_HOLIDAY_RULES = {
    "US": {
        **_US_BANK_HOLIDAYS,
        "New Year's Day": _observed_date_expr(1, 1, -1, 1),
        "Veterans Day": _observed_date_expr(11, 11, -1, 1),
    },
    "USBOND": {**_US_BANK_HOLIDAYS, **_GOOD_FRIDAY},
    "USEXCH": {
        **_US_MARKET_HOLIDAYS,
        **_GOOD_FRIDAY,
        "Martin Luther King Day": _if_year_expr(
            ">= 1998", _weekday_on_or_after_expr(1, 15, _MONDAY)
        ),
    },
    "UK": {
        **_EASTER_HOLIDAYS,
        "New Year's Day": _observed_date_expr(1, 1, 2, 1),
        "Early May Bank Holiday": _if_year_expr(
            "NOT IN (1995, 2020)", _weekday_on_or_after_expr(5, 1, _MONDAY)
        ),
        "Spring Bank Holiday": _if_year_expr(
            "NOT IN (2002, 2012, 2022)", _weekday_on_or_after_expr(5, 25, _MONDAY)
        ),
        "Summer Bank Holiday": _weekday_on_or_after_expr(8, 25, _MONDAY),
        "Christmas Day": _observed_date_expr(12, 25, 2, 2),
        "Boxing Day": _observed_date_expr(12, 26, 2, 2),
    },
    "EURO": {
        **{
            name: _if_year_expr(">= 2000", date_expr)
            for name, date_expr in _EASTER_HOLIDAYS.items()
        },
        "New Year's Day": _fixed_date_expr(1, 1),
        "Labour Day": _if_year_expr(">= 2000", _fixed_date_expr(5, 1)),
        "Christmas Day": _fixed_date_expr(12, 25),
        "Boxing Day": _if_year_expr(">= 2000", _fixed_date_expr(12, 26)),
    },
}

# One-off closures and rescheduled holidays.
_SPECIAL_CLOSURES = {
    "USEXCH": (
        "1994-04-27",
        "2001-09-11",
        "2001-09-12",
        "2001-09-13",
        "2001-09-14",
        "2004-06-11",
        "2007-01-02",
        "2012-10-29",
        "2012-10-30",
        "2018-12-05",
        "2025-01-09",
    ),
    "USBOND": ("2004-06-11", "2012-10-30", "2018-12-05"),
    "UK": (
        "1995-05-08",
        "1999-12-31",
        "2002-06-03",
        "2002-06-04",
        "2011-04-29",
        "2012-06-04",
        "2012-06-05",
        "2020-05-08",
        "2022-06-02",
        "2022-06-03",
        "2022-09-19",
        "2023-05-08",
    ),
    "EURO": ("1998-12-31", "1999-12-31", "2001-12-31"),
}


def build_standard_holidays(
    spark: SparkSession, first_year: int = 1971, last_year: int = 2199
) -> DataFrame:
    """Build a holiday table for the ``US``, ``USBOND``, ``USEXCH``, ``UK`` and ``EURO`` calendars."""
    holidays = [
        (calendar, name, date_expr)
        for calendar, rules in _HOLIDAY_RULES.items()
        for name, date_expr in rules.items()
    ]
    holidays += [
        (
            calendar,
            "Special closure",
            _if_year_expr(f"= {closure_date[:4]}", f"DATE'{closure_date}'"),
        )
        for calendar, closure_dates in _SPECIAL_CLOSURES.items()
        for closure_date in closure_dates
    ]
    stack_args = ", ".join(
        f"""'{calendar}', '{name.replace("'", "")}', {date_expr}"""
        for calendar, name, date_expr in holidays
    )
    return (
        _add_easter_date(
            spark.range(first_year, last_year + 1, numPartitions=1).selectExpr(
                "int(id) AS year"
            )
        )
        .selectExpr(
            f"stack({len(holidays)}, {stack_args}) AS (calendar_name, holiday_name, holiday_date)"
        )
        .filter("holiday_date IS NOT NULL")
        .select("calendar_name", "holiday_date", "holiday_name")
    )


def _add_easter_date(years: DataFrame) -> DataFrame:
    """Add Easter Sunday: the first Sunday after the Paschal full moon in the Gregorian calendar."""
    century = "(year div 100)"
    moon_offset_expr = f"pmod(19 * (year % 19) + 15 + {century} - {century} div 4 - (8 * {century} + 13) div 25, 30)"
    full_moon_expr = (
        "date_add(make_date(year, 3, 21), int(moon - (moon + year % 19 div 11) div 29))"
    )
    return years.selectExpr("year", f"{moon_offset_expr} AS moon").selectExpr(
        "year", f"next_day({full_moon_expr}, 'Sun') AS easter"
    )
