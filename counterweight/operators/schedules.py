"""Schedules and cash flows for swaps and FX forwards.

``keys`` are the columns that identify a netting set, usually just the counterparty.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from counterweight.functions.dates import (
    act_360,
    add_tenor,
    calendar_months_between,
    thirty_360,
)
from counterweight.functions.sql import exprs, literal
from counterweight.operators.calendars import (
    FIXING_CALENDAR,
    SETTLEMENT_CALENDAR,
    Calendar,
)

COUNTERPARTY_KEYS = ("counterparty",)

# Period length in months and business-day calendar for each leg of a USD swap.
_LEG_CONVENTIONS = {"fixed": (6, SETTLEMENT_CALENDAR), "floating": (3, FIXING_CALENDAR)}


def trade_maturities(trades: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``settlement`` and ``maturity`` dates to swaps and forwards.

    A swap settles two business days after its start date and its maturity rolls Modified Following. A forward
    settles on its start date and its maturity rolls Following.
    """
    calendar_name = literal(SETTLEMENT_CALENDAR)
    with_settlement = calendar.roll(
        trades, calendar_name, "start_date", spot_date="later"
    ).selectExpr("*", "IF(product = 'swap', spot_date, start_date) AS settlement")
    with_end_dates = calendar.roll(
        with_settlement,
        calendar_name,
        add_tenor("settlement", "tenor"),
        swap_end="modified",
        forward_end="following",
    )
    return with_end_dates.selectExpr(
        *trades.columns,
        "settlement",
        "IF(product = 'swap', swap_end, forward_end) AS maturity",
    )


def filter_unexpired(trades: DataFrame, as_of: date) -> DataFrame:
    """Drop trades that matured before the month of ``as_of``. A leg may end after maturity, but in the same month."""
    return trades.filter(f"maturity >= {literal(as_of.replace(day=1))}")


def build_coupon_schedule(legs: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode legs into coupon periods from ``accrual_start`` to ``pay_date``.

    Each leg needs ``settlement``, ``maturity``, ``period_months`` and ``calendar_name``. Dates are generated forward
    from settlement and rolled Modified Following. Periods with zero length after rolling are dropped.
    """
    last_period = (
        f"int({calendar_months_between('settlement', 'maturity')} div period_months)"
    )
    periods = (
        legs.selectExpr(
            "*", f"explode(sequence(0, greatest({last_period}, 0))) AS periods_before"
        )
        .selectExpr(
            "*",
            "add_months(settlement, periods_before * period_months) AS unrolled_start",
        )
        .filter("unrolled_start < maturity")
    )
    unrolled_end = (
        "least(add_months(settlement, (periods_before + 1) * period_months), maturity)"
    )
    with_accrual_start = calendar.roll(
        periods, "calendar_name", "unrolled_start", accrual_start="modified"
    )
    rolled = calendar.roll(
        with_accrual_start, "calendar_name", unrolled_end, pay_date="modified"
    )
    return rolled.filter("pay_date > accrual_start").drop(
        "periods_before", "unrolled_start"
    )


def swap_cashflows(
    trades: DataFrame, calendar: Calendar, keys: Sequence[str] = COUNTERPARTY_KEYS
) -> DataFrame:
    """Return one cash flow per swap, leg and period. Amounts the bank receives are positive."""
    leg_structs = ", ".join(
        f"named_struct('leg', '{leg}', 'period_months', {months}, 'calendar_name', '{calendar_name}')"
        for leg, (months, calendar_name) in _LEG_CONVENTIONS.items()
    )
    legs = trades.filter("product = 'swap'").selectExpr(
        "*", f"inline(array({leg_structs}))"
    )
    periods = calendar.roll(
        build_coupon_schedule(legs, calendar),
        literal(FIXING_CALENDAR),
        "accrual_start",
        reset="earlier",
    )
    date_columns = ("accrual_start", "pay_date")
    return periods.selectExpr(
        "*",
        f"IF(leg = 'fixed', {thirty_360(*date_columns)}, {act_360(*date_columns)}) AS year_fraction",
        "IF((leg = 'floating') = (side = 'Payer'), notional, -notional) AS signed_notional",
    ).selectExpr(
        "trade_id",
        "leg",
        "row_number() OVER (PARTITION BY trade_id, leg ORDER BY pay_date) AS period_no",
        *keys,
        *date_columns,
        "IF(leg = 'floating', reset, NULL) AS fixing_date",
        "year_fraction",
        "signed_notional",
        "IF(leg = 'fixed', signed_notional * fixed_rate * year_fraction, NULL) AS amount",
    )


def filter_unpaid(cashflows: DataFrame, as_of: date) -> DataFrame:
    """Keep cash flows due after ``as_of``. A cash flow due on ``as_of`` counts as paid."""
    return cashflows.filter(f"pay_date > {literal(as_of)}")


def net_cashflows(
    cashflows: DataFrame, keys: Sequence[str] = COUNTERPARTY_KEYS
) -> DataFrame:
    """Aggregate cash flows by netting set, leg and period dates.

    This leaves each netting set with a few rows per calendar day, regardless of its trade count.
    """
    return cashflows.groupBy(
        *keys, "leg", "accrual_start", "pay_date", "fixing_date", "year_fraction"
    ).agg(
        *exprs(
            "count(*) AS n_periods",
            "sum(signed_notional) AS signed_notional",
            "sum(amount) AS amount",
        )
    )


def net_forwards(
    trades: DataFrame, as_of: date, keys: Sequence[str] = COUNTERPARTY_KEYS
) -> DataFrame:
    """Sum the ``euros`` bought and ``dollars`` paid on live forwards, by netting set and maturity."""
    live_forwards = trades.filter(
        f"product = 'forward' AND maturity >= {literal(as_of)}"
    )
    return live_forwards.groupBy(*keys, "maturity").agg(
        *exprs(
            "count(*) AS n_forwards",
            "sum(notional) AS euros",
            "sum(notional * strike) AS dollars",
        )
    )


def get_reset_dates(
    cashflows: DataFrame, as_of: date, keys: Sequence[str] = COUNTERPARTY_KEYS
) -> DataFrame:
    """Return each netting set's fixing dates on or after ``as_of``, with the notional that resets on each."""
    return (
        cashflows.filter(f"leg = 'floating' AND fixing_date >= {literal(as_of)}")
        .groupBy(*keys, "fixing_date")
        .agg(
            *exprs(
                "count(*) AS n_coupons",
                "sum(signed_notional) AS net_notional",
                "sum(abs(signed_notional)) AS gross_notional",
            )
        )
    )


def coupon_fixings(
    cashflows: DataFrame, rates: DataFrame, max_age: int | None = None
) -> DataFrame:
    """Add ``rate``, ``rate_date`` and ``age_days`` to floating periods that have fixed, and fill their ``amount``.

    ``rates`` comes from ``build_daily_rate_lookup`` and holds the latest index rate on or before each date. If
    ``max_age`` is given, rates older than that many days are ignored. Periods with no matching rate keep nulls.
    """
    if max_age is not None:
        rates = rates.filter(f"datediff(fixing_date, rate_date) <= {max_age:d}")
    return cashflows.join(rates, "fixing_date", "left").selectExpr(
        *(name for name in cashflows.columns if name != "amount"),
        "rate",
        "rate_date",
        "datediff(fixing_date, rate_date) AS age_days",
        "coalesce(amount, signed_notional * rate * year_fraction) AS amount",
    )
