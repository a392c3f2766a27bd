"""Historical portfolio valuation and attribution of daily NPV changes (P&L explain)."""

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from counterweight.functions.curves import factor
from counterweight.functions.dates import act_365f, act_act_isda
from counterweight.functions.sql import exprs, literal


def pivot_curves_by_day(curves: DataFrame) -> DataFrame:
    """Return the ``usd_curve`` and ``eur_curve`` for each day that has both."""
    usd_curves, eur_curves = (
        curves.filter(f"curve_name = '{name}'").selectExpr(
            "as_of", f"curve AS {name.lower()}_curve"
        )
        for name in ("USD", "EUR")
    )
    return usd_curves.join(eur_curves, "as_of")


def expand_to_active_days(
    df: DataFrame, days: Sequence[date], last_day: str
) -> DataFrame:
    """Explode each row into one row per ``as_of`` date in ``days``, from ``booked_on`` to ``last_day`` inclusive.

    Both bounds are resolved through a lookup array indexed by calendar day, so out-of-range rows are never generated.
    """
    start_date = min(days, default=date.min)
    offsets = sorted((day - start_date).days for day in days)
    index_by_offset = [
        bisect_left(offsets, offset) for offset in range(max(offsets, default=0) + 2)
    ]

    def day_index_expr(day: str, shift: int) -> str:
        offset = f"least(greatest(datediff({day}, {literal(start_date)}) + {shift}, 0), {len(index_by_offset) - 1})"
        return f"from_json('{index_by_offset}', 'ARRAY<INT>')[{offset}]"

    with_bounds = df.selectExpr(
        "*",
        f"{day_index_expr('booked_on', 0)} AS opens",
        f"{day_index_expr(last_day, 1)} AS closes",
    )
    explode_expr = f"explode(slice(from_json('{offsets}', 'ARRAY<INT>'), opens + 1, greatest(closes - opens, 0))) AS offset"
    return with_bounds.selectExpr("*", explode_expr).selectExpr(
        *df.columns, f"{literal(start_date)} + offset AS as_of"
    )


def daily_trade_values(
    trades: DataFrame,
    cashflows: DataFrame,
    curves: DataFrame,
    days: Sequence[date],
    fx_spot: float,
) -> DataFrame:
    """Compute each trade's ``npv`` on each of ``days`` from ``booked_on`` onward. It is 0 once ``has_ended`` is true.

    ``cashflows`` holds swap periods with ``booked_on`` and all known fixings; ``curves`` comes from ``pivot_curves_by_day``.
    """

    def usd_discount_factor(day: str) -> str:
        return factor("usd_curve", act_365f("as_of", day))

    unfixed_coupon_pv = (
        f"signed_notional * ({usd_discount_factor('accrual_start')} - pay_factor)"
    )
    period_values = (
        expand_to_active_days(cashflows, days, "pay_date - 1")
        .join(curves, "as_of")
        .selectExpr("*", f"{usd_discount_factor('pay_date')} AS pay_factor")
        .selectExpr(
            "trade_id",
            "as_of",
            f"IF(fixing_date > as_of, {unfixed_coupon_pv}, coalesce(amount, 0D) * pay_factor) value",
        )
    )
    forward_pv = f"notional * ({literal(fx_spot)} * {factor('eur_curve', 'eur_years')} - strike * {usd_discount_factor('maturity')})"
    forward_values = (
        expand_to_active_days(trades.filter("product = 'forward'"), days, "maturity")
        .join(curves, "as_of")
        .selectExpr("*", f"{act_act_isda('as_of', 'maturity')} AS eur_years")
        .selectExpr("trade_id", "as_of", f"{forward_pv} AS value")
    )
    trade_values = (
        period_values.union(forward_values)
        .groupBy("trade_id", "as_of")
        .agg(*exprs("sum(value) AS value"))
    )
    trade_days = expand_to_active_days(
        trades.select("trade_id", "counterparty", "booked_on"), days, literal(date.max)
    )
    return trade_days.join(trade_values, ["trade_id", "as_of"], "left").selectExpr(
        "as_of",
        "trade_id",
        "counterparty",
        "coalesce(value, 0D) AS npv",
        "value IS NULL AS has_ended",
    )


def attribute_npv_changes(trade_values: DataFrame, first_day: date) -> DataFrame:
    """Compute each counterparty's daily ``npv`` and attribute its change to new trades, ended trades and revaluation."""
    attribution_exprs = {
        "new_trades": "IF(before IS NULL, npv, 0D)",
        "ended_trades": "IF(has_ended, 0D - before, 0D)",
        "revaluation": "IF(has_ended, 0D, npv - before)",
    }
    is_after_first_day = f"as_of > {literal(first_day)}"
    agg_exprs = (
        f"IF({is_after_first_day}, coalesce(sum({expr}), 0D), NULL) AS {name}"
        for name, expr in attribution_exprs.items()
    )
    with_previous_npv = trade_values.selectExpr(
        "*", "lag(npv) OVER (PARTITION BY trade_id ORDER BY as_of) AS before"
    )
    return with_previous_npv.groupBy("as_of", "counterparty").agg(
        *exprs("sum(npv) AS npv", *agg_exprs)
    )
