"""Business calendars. A business day is any weekday that is not in the holiday table."""

from collections.abc import Collection
from datetime import date, timedelta
from itertools import count, islice

from pyspark.sql import DataFrame

from counterweight.functions.dates import add_tenor
from counterweight.functions.sql import exprs, literal
from counterweight.operators.relational import computed_once, spread
from counterweight.sources.scratch import stage_lookup_table

SETTLEMENT_CALENDAR = "US"
FIXING_CALENDAR = "UK"
EURO_CALENDAR = "EURO"
SPOT_LAG = 2

_DATE_ADJUSTMENTS = ("following", "preceding", "later", "earlier")


def business_calendar(
    holidays: DataFrame,
    start_date: date = date(1985, 1, 1),
    end_date: date = date(2080, 12, 31),
) -> DataFrame:
    """Build the date dimension for every calendar, with business-day numbers, adjusted dates and spot dates."""
    holiday_sets = spread(_collect_holidays(holidays), "calendar_name")
    return _build_calendar_days(
        holiday_sets, literal(start_date), literal(end_date), SPOT_LAG
    ).selectExpr(
        "calendar_name",
        "calendar_date",
        "is_business",
        "business_no",
        "following AS following_date",
        "preceding AS preceding_date",
        f"{_modified_following('calendar_date', 'following', 'preceding')} AS modified_date",
        "later AS plus_two",
        "earlier AS minus_two",
    )


class Calendar:
    """Applies business-day adjustments to DataFrame date columns.

    Most dates only need a weekend adjustment, which is computed arithmetically. Only dates near a
    holiday are stored in a lookup table, so the table stays small and dates in any year are supported.

    Args:
        calendar_names: The calendars to load. Defaults to all calendars in the holiday table.
        lag: The number of business days to shift by for the ``later`` and ``earlier`` adjustments.
    """

    def __init__(
        self,
        holidays: DataFrame,
        calendar_names: Collection[str] | None = None,
        lag: int = SPOT_LAG,
    ) -> None:
        if lag < 1:
            raise ValueError(f"lag must be at least one business day, not {lag}")
        self.lag = lag
        if calendar_names is not None:
            holidays = holidays.filter(
                f"calendar_name IN ({', '.join(map(literal, calendar_names))})"
            )
        padding_days = 2 * lag + 7
        start_date = f"date_sub(array_min(closed), {padding_days})"
        end_date = f"date_add(array_max(closed), {padding_days})"
        calendar_days = _build_calendar_days(
            _collect_holidays(holidays), start_date, end_date, lag
        )
        is_exception = " OR ".join(
            f"{adjustment} != {_weekend_adjustment('calendar_date', adjustment, lag)}"
            for adjustment in _DATE_ADJUSTMENTS
        )
        self._exceptions = stage_lookup_table(
            calendar_days.filter(is_exception).selectExpr(
                "calendar_name AS roll_calendar",
                "calendar_date AS roll_date",
                f"array({', '.join(_DATE_ADJUSTMENTS)}) AS rolled",
            )
        )

    def roll(
        self, rows: DataFrame, calendar: str, day: str, **adjustments: str
    ) -> DataFrame:
        """Add an adjusted copy of ``day`` for each ``column_name=adjustment`` keyword argument.

        ``calendar`` and ``day`` are SQL expressions, so the calendar can vary by row. Supported adjustments
        are ``following``, ``preceding``, ``modified`` (Modified Following), ``unadjusted``, and ``later``
        and ``earlier``, which shift by ``lag`` business days.
        """
        adjustment_exprs = {
            adjustment: f"coalesce(get(rolled, {index}), {_weekend_adjustment('roll_date', adjustment, self.lag)})"
            for index, adjustment in enumerate(_DATE_ADJUSTMENTS)
        }
        adjustment_exprs["modified"] = _modified_following(
            "roll_date", adjustment_exprs["following"], adjustment_exprs["preceding"]
        )
        adjustment_exprs["unadjusted"] = "roll_date"
        adjusted_df = (
            rows.selectExpr("*", f"{calendar} AS roll_calendar", f"{day} AS roll_date")
            .join(self._exceptions, ["roll_calendar", "roll_date"], "left")
            .selectExpr(
                "* EXCEPT (roll_calendar, roll_date, rolled)",
                *(
                    f"{adjustment_exprs[adjustment]} AS {name}"
                    for name, adjustment in adjustments.items()
                ),
            )
        )
        return computed_once(adjusted_df, *adjustments)


def roll_dates(
    rows: DataFrame,
    calendar: Calendar,
    calendar_name: str,
    day: str,
    tenor: str,
    convention: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` as ``day`` plus ``tenor``, adjusted by ``convention`` on the given calendar."""
    return calendar.roll(
        rows, literal(calendar_name), add_tenor(day, tenor), **{output_col: convention}
    )


def with_index_periods(rows: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the ``value_date`` and ``index_end`` of the three-month deposit fixed on ``fixing_date``."""
    with_value_date = calendar.roll(
        rows, literal(FIXING_CALENDAR), "fixing_date", value_date="later"
    )
    return roll_dates(
        with_value_date,
        calendar,
        FIXING_CALENDAR,
        "value_date",
        "'3M'",
        "modified",
        "index_end",
    )


def business_days(
    holidays: DataFrame, calendar_name: str, start_date: date, end_date: date
) -> list[date]:
    """Return a calendar's business days in an inclusive date range, for use as query parameters."""
    in_range = f"calendar_name = {literal(calendar_name)} AND holiday_date BETWEEN {literal(start_date)} AND {literal(end_date)}"
    holiday_dates = set(
        holidays.filter(in_range).selectExpr("collect_set(holiday_date)").first()[0]
    )
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.weekday() < 5 and day not in holiday_dates]


def shift_date(holidays: DataFrame, calendar_name: str, day: date, n_days: int) -> date:
    """Return the date ``n_days`` business days after ``day``, or before it if ``n_days`` is negative."""
    if n_days == 0:
        raise ValueError("a shift must cover at least one business day")
    direction, search_days = (1 if n_days > 0 else -1), 2 * abs(n_days) + 7
    while True:
        bounds = sorted(
            day + timedelta(direction * offset) for offset in (1, search_days)
        )
        days = business_days(holidays, calendar_name, *bounds)[::direction]
        if len(days) >= abs(n_days):
            return days[abs(n_days) - 1]
        search_days *= 2


def _collect_holidays(holidays: DataFrame) -> DataFrame:
    return holidays.groupBy("calendar_name").agg(
        *exprs("collect_set(holiday_date) AS closed")
    )


def _build_calendar_days(
    holiday_sets: DataFrame, start_date: str, end_date: str, lag: int
) -> DataFrame:
    """Return each date in the range with all ``_DATE_ADJUSTMENTS``, looked up in an array of business days."""
    padding_days = f"2 * (size(closed) + {lag}) + 7"
    all_days = f"sequence(unix_date(first_day) - ({padding_days}), unix_date(last_day) + {padding_days})"
    business_days_expr = f"""filter(
        array_except({all_days}, transform(closed, d -> unix_date(d))), d -> {_weekday("d")} < 5)"""

    def business_day_at(offset: int) -> str:
        return f"date_from_unix_date(get(open_days, position + {offset}))"

    return (
        holiday_sets.selectExpr(
            "*", f"{start_date} AS first_day", f"{end_date} AS last_day"
        )
        .selectExpr(
            "calendar_name",
            "first_day",
            "last_day",
            f"{business_days_expr} AS open_days",
        )
        .selectExpr(
            "*", "size(filter(open_days, d -> d < unix_date(first_day))) AS open_before"
        )
        .selectExpr("*", "posexplode_outer(open_days) AS (position, open_day)")
        .selectExpr(
            "calendar_name",
            "first_day",
            "last_day",
            "position - open_before AS open_since_first",
            f"{business_day_at(-lag)} AS earlier",
            f"{business_day_at(-1)} AS previous_open",
            f"{business_day_at(0)} AS following",
            f"{business_day_at(lag - 1)} AS later_if_closed",
            f"{business_day_at(lag)} AS later_if_open",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(following, previous_open) - 1)) AS days_to_open",
        )
        .selectExpr(
            "*",
            "date_sub(following, days_to_open) AS calendar_date",
            "days_to_open = 0 AS is_business",
        )
        .filter("calendar_date BETWEEN first_day AND last_day")
        .selectExpr(
            "calendar_name",
            "calendar_date",
            "is_business",
            "open_since_first + int(is_business) AS business_no",
            "following",
            "IF(is_business, following, previous_open) AS preceding",
            "IF(is_business, later_if_open, later_if_closed) AS later",
            "earlier",
        )
    )


def _modified_following(day: str, following: str, preceding: str) -> str:
    return f"IF({following} = {day} OR {following} <= last_day({day}), {following}, {preceding})"


def _weekend_adjustment(day: str, adjustment: str, lag: int) -> str:
    """Return SQL that adjusts ``day`` for weekends only, using a precomputed offset per day of the week."""
    start_offset, direction, n_skipped = {
        "following": (0, 1, 0),
        "preceding": (0, -1, 0),
        "later": (1, 1, lag - 1),
        "earlier": (-1, -1, lag - 1),
    }[adjustment]
    offsets = []
    for weekday in range(7):
        business_day_offsets = (
            offset
            for offset in count(start_offset, direction)
            if (weekday + offset) % 7 < 5
        )
        offsets.append(str(next(islice(business_day_offsets, n_skipped, None))))
    return f"date_add({day}, get(array({', '.join(offsets)}), {_weekday(f'unix_date({day})')}))"


def _weekday(unix_day: str) -> str:
    """Return SQL for the day of the week (Monday is 0). Avoids Spark's ``weekday``, which creates a date object per row."""
    return f"pmod({unix_day} + 3, 7)"
