"""Present values, par rates and rate sensitivities of individual trades.

``cashflows`` are unpaid swap periods with the historical fixings filled in.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from counterweight.functions.curves import factor
from counterweight.functions.sql import exprs, literal
from counterweight.operators.claims import swap_claims
from counterweight.operators.curves import TodayCurves
from counterweight.operators.schedules import COUNTERPARTY_KEYS

STRIKE_PERCENTS = (80, 100, 120)
BASIS_POINT = 0.0001


def discount_cashflows(cashflows: DataFrame, curves: TodayCurves) -> DataFrame:
    """Add each period's ``pay_factor`` and ``value``. A coupon whose fixing is missing is worth 0."""
    unfixed_value = (
        f"signed_notional * ({factor('usd_curve', 'start_time')} - pay_factor)"
    )
    is_unfixed = f"fixing_date > {literal(curves.as_of)}"
    return (
        curves.attach(cashflows)
        .selectExpr(
            "*",
            f"{curves.time('USD', 'accrual_start')} AS start_time",
            f"{curves.time('USD', 'pay_date')} AS pay_time",
        )
        .selectExpr("*", f"{factor('usd_curve', 'pay_time')} AS pay_factor")
        .selectExpr(
            *cashflows.columns,
            "pay_factor",
            f"IF({is_unfixed}, {unfixed_value}, coalesce(amount, 0D) * pay_factor) AS value",
        )
    )


def compute_swap_npv(cashflows: DataFrame, curves: TodayCurves) -> DataFrame:
    """Compute each swap's leg values, NPV, ``annuity`` per unit of notional and signed ``fixed_notional``."""
    legs = (
        discount_cashflows(cashflows, curves)
        .groupBy("trade_id", "counterparty")
        .agg(
            *exprs(
                "sum(IF(leg = 'fixed', value, 0D)) AS fixed_leg",
                "sum(IF(leg = 'floating', value, 0D)) AS floating_leg",
                "sum(IF(leg = 'fixed', year_fraction * pay_factor, 0D)) AS annuity",
                "max(IF(leg = 'fixed', signed_notional, NULL)) AS fixed_notional",
            )
        )
    )
    return legs.selectExpr("*", "fixed_leg + floating_leg AS npv")


def swap_par_rates(
    swap_npvs: DataFrame, strike_percents: Sequence[int] = STRIKE_PERCENTS
) -> DataFrame:
    """Compute each swap's par rate, and its NPV at percentages of that rate, from ``compute_swap_npv`` output."""
    return (
        swap_npvs.selectExpr(
            "*", "try_divide(-floating_leg, fixed_notional * annuity) AS par_rate"
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, strike_percents))})) AS strike_percent",
        )
        .selectExpr(
            "trade_id",
            "strike_percent",
            "annuity",
            "par_rate",
            "par_rate * strike_percent / 100 AS strike",
            "IF(par_rate IS NULL, NULL, floating_leg - floating_leg * (strike_percent / 100)) AS npv",
        )
    )


def compute_fx_forward_npv(
    trades: DataFrame, curves: TodayCurves, fx_spot: float
) -> DataFrame:
    """Compute each live FX forward's ``npv``, and a ``static_npv`` that leaves the EUR leg undiscounted."""
    live_forwards = curves.attach(
        trades.filter(f"product = 'forward' AND maturity >= {literal(curves.as_of)}")
    )
    simple_interest = "IF(years > 0, (pow(usd_factor, -1 / years) - 1) * years, 0D)"
    return (
        live_forwards.selectExpr(
            "*",
            f"{curves.time('USD', 'maturity')} AS years",
            f"{curves.time('EUR', 'maturity')} AS eur_years",
        )
        .selectExpr("*", f"{factor('usd_curve', 'years')} AS usd_factor")
        .selectExpr(
            "trade_id",
            "counterparty",
            "maturity",
            f"notional * ({literal(fx_spot)} * {factor('eur_curve', 'eur_years')} - strike * usd_factor) AS npv",
            f"notional * ({literal(fx_spot)} - try_divide(strike, 1 + {simple_interest})) AS static_npv",
        )
    )


def compute_rate_sensitivities(
    cashflows: DataFrame, curves: TodayCurves, shift: float = BASIS_POINT
) -> DataFrame:
    """Compute the change in each counterparty's swap NPV when one pillar's zero rate is bumped by ``shift``.

    A payment depends only on its two adjacent pillars, so it is repriced twice rather than once per pillar.
    """
    payments = swap_claims(cashflows, COUNTERPARTY_KEYS, curves.as_of).groupBy(
        "counterparty", "pay_day"
    )
    pillar_days = ", ".join(
        str((pillar - curves.as_of).days) for pillar in curves.pillar_dates["USD"]
    )
    days = f"array(0, {pillar_days})"
    bump = f"-{literal(shift)} * {days}[pillar] / 365"
    weighted_payments = (
        curves.attach(payments.agg(*exprs("sum(amount) AS amount")))
        .selectExpr(
            "counterparty",
            "pay_day",
            f"amount * {factor('usd_curve', '(pay_day / 365D)')} AS value",
            f"least(size(filter({days}, d -> d <= pay_day)), size({days}) - 1) AS after",
        )
        .selectExpr(
            "*",
            f"(pay_day - {days}[after - 1]) / ({days}[after] - {days}[after - 1]) AS share",
        )
        .selectExpr(
            "counterparty",
            "value",
            "explode(map(after - 1, 1 - share, after, share)) AS (pillar, weight)",
        )
    )
    npv_changes = (
        weighted_payments.groupBy("counterparty", "pillar")
        .agg(*exprs(f"sum(value * expm1(weight * {bump})) AS npv_change"))
        .groupBy("counterparty")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(pillar, npv_change))) AS changes"
            )
        )
    )
    return npv_changes.selectExpr(
        "*", f"posexplode(array({pillar_days})) AS (position, day)"
    ).selectExpr(
        "counterparty",
        f"{literal(curves.as_of)} + day AS pillar_date",
        "coalesce(changes[position + 1], 0D) AS npv_change",
    )
