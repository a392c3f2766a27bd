"""Slow reference implementations of calculations that SQL can't express, solved per instrument by bisection."""

import calendar
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, timedelta

ONE_DAY = timedelta(1)


def grouped(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def bisect(func: Callable[[float], float], low: float, high: float) -> float | None:
    f_low = func(low)
    if f_low * func(high) > 0:
        return None
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if func(mid) * f_low > 0 else (low, mid)
    return low


def add_months(day: date, months: int) -> date:
    year, month = divmod(12 * day.year + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def act_act(start: date, end: date) -> float:
    def elapsed_year_fraction(day: date) -> float:
        return (day - date(day.year, 1, 1)).days / (365 + calendar.isleap(day.year))

    return (
        end.year
        - start.year
        + elapsed_year_fraction(end)
        - elapsed_year_fraction(start)
    )


def normal_cdf(x: float) -> float:
    return math.erfc(-x / math.sqrt(2)) / 2


def black_price(forward: float, strike: float, std_dev: float) -> float:
    d1 = math.log(forward / strike) / std_dev + std_dev / 2
    return forward * normal_cdf(d1) - strike * normal_cdf(d1 - std_dev)


class HolidayCalendar:
    def __init__(self, rows: Iterable[dict]) -> None:
        self._closed = {(row["calendar_name"], row["holiday_date"]) for row in rows}

    def shift(self, calendar_name: str, day: date, business_days: int) -> date:
        step = ONE_DAY if business_days > 0 else -ONE_DAY
        for _ in range(abs(business_days)):
            day += step
            while day.weekday() > 4 or (calendar_name, day) in self._closed:
                day += step
        return day

    def following(self, calendar_name: str, day: date) -> date:
        return self.shift(calendar_name, day - ONE_DAY, 1)

    def modified(self, calendar_name: str, day: date) -> date:
        following = self.following(calendar_name, day)
        return (
            following
            if following.month == day.month
            else self.shift(calendar_name, day + ONE_DAY, -1)
        )


class FlatForward:
    """A curve with piecewise-constant forward rates between pillar times and flat extrapolation outside them."""

    def __init__(
        self, times: tuple[float, ...] = (), rates: tuple[float, ...] = ()
    ) -> None:
        self.times, self.rates = times, rates

    def __call__(self, time: float) -> float:
        integral, start = 0.0, 0.0
        for end, rate in zip(self.times, self.rates):
            if time <= end or end == self.times[-1]:
                return math.exp(-integral - rate * (time - start))
            integral = integral + rate * (end - start)
            start = end
        raise ValueError("the curve is empty")

    @classmethod
    def fit(
        cls, quotes: Iterable[tuple[float, Callable]], low: float, high: float
    ) -> "FlatForward":
        curve = cls()
        for time, pricing_error in quotes:
            if time <= (curve.times or (0.0,))[-1]:
                break
            rate = bisect(
                lambda trial: pricing_error(
                    cls((*curve.times, time), (*curve.rates, trial))
                ),
                low,
                high,
            )
            if rate is None:
                break
            curve = cls((*curve.times, time), (*curve.rates, rate))
        return curve
