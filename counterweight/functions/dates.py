"""Tenor arithmetic and day-count conventions."""

DAY_COUNTS = (
    "act_360",
    "act_365f",
    "act_act_isda",
    "act_act_bond",
    "thirty_360",
    "thirty_e_360",
)

# A day is a whole number of ticks in both leap and non-leap years, so Act/Act fractions are exact up to
# one final division and a date that falls on a curve pillar matches it exactly.
_TICKS_PER_YEAR = 365 * 366


def tenor_count(tenor: str) -> str:
    """Extract the numeric part of a normalized tenor such as ``18M``."""
    return f"try_cast(left({tenor}, length({tenor}) - 1) AS INT)"


def tenor_months(tenor: str) -> str:
    """Convert a normalized ``M`` or ``Y`` tenor to months."""
    return f"({tenor_count(tenor)} * IF(endswith({tenor}, 'Y'), 12, 1))"


def add_tenor(day: str, tenor: str) -> str:
    """Add a normalized tenor to ``day``, clamping to month end and applying no business-day adjustment."""
    plus_weeks = f"date_add({day}, 7 * {tenor_count(tenor)})"
    plus_months = f"add_months({day}, {tenor_months(tenor)})"
    return f"IF(endswith({tenor}, 'W'), {plus_weeks}, {plus_months})"


def calendar_months_between(start: str, end: str) -> str:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return f"(12 * (year({end}) - year({start})) + month({end}) - month({start}))"


def date_to_int(day: str) -> str:
    """Encode a date as the integer ``yyyyMMdd``. Integer division of a difference by 10000 gives whole years."""
    return f"(10000 * year({day}) + 100 * month({day}) + day({day}))"


def act_360(start: str, end: str) -> str:
    """Return the Act/360 year fraction: actual days divided by 360."""
    return f"(datediff({end}, {start}) / 360D)"


def act_365f(start: str, end: str) -> str:
    """Return the Act/365 Fixed year fraction: actual days divided by 365."""
    return f"(datediff({end}, {start}) / 365D)"


def act_act_isda(start: str, end: str) -> str:
    """Return the Act/Act ISDA year fraction: each day counts as 1/366 in a leap year and 1/365 otherwise."""

    def to_ticks(day: str) -> str:
        is_leap = (
            f"year({day}) % 4 = 0 AND (year({day}) % 100 != 0 OR year({day}) % 400 = 0)"
        )
        return f"(year({day}) * {_TICKS_PER_YEAR}L + (dayofyear({day}) - 1) * IF({is_leap}, 365, 366))"

    return f"(({to_ticks(end)} - {to_ticks(start)}) / {_TICKS_PER_YEAR}D)"


def thirty_360(start: str, end: str) -> str:
    """Return the 30/360 bond basis year fraction: an end day of 31 becomes 30 only if the start day is 30 or 31."""
    end_day = f"IF(day({start}) >= 30, least(day({end}), 30), day({end}))"
    return f"((30 * {calendar_months_between(start, end)} + {end_day} - least(day({start}), 30)) / 360D)"


def thirty_e_360(start: str, end: str) -> str:
    """Return the 30E/360 year fraction: the 31st always counts as the 30th."""
    return f"((30 * {calendar_months_between(start, end)} + least(day({end}), 30) - least(day({start}), 30)) / 360D)"


def day_count_fractions(
    start: str, end: str, period_days: str, period_months: str
) -> dict[str, str]:
    """Return the year fraction from ``start`` to ``end`` under each convention in ``DAY_COUNTS``.

    ``period_days`` and ``period_months`` give the length of the full coupon period containing both dates.
    """
    return {
        "act_360": act_360(start, end),
        "act_365f": act_365f(start, end),
        "act_act_isda": act_act_isda(start, end),
        "act_act_bond": f"({period_months} / 12D * datediff({end}, {start}) / {period_days})",
        "thirty_360": thirty_360(start, end),
        "thirty_e_360": thirty_e_360(start, end),
    }


def year_fraction(
    day_count: str, start: str, end: str, period_days: str, period_months: str
) -> str:
    """Return the year fraction under the ``day_count`` convention, or null if the convention is unknown."""
    fractions = day_count_fractions(start, end, period_days, period_months)
    cases = " ".join(
        f"WHEN '{name}' THEN {fraction}" for name, fraction in fractions.items()
    )
    return f"CASE {day_count} {cases} END"
