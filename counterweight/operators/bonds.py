"""Schedules, cash flows, prices and yields for a portfolio of zero-coupon, fixed-rate and floating-rate bonds."""

from datetime import date

from pyspark.sql import DataFrame

from counterweight.functions.curves import factor, log_factor
from counterweight.functions.dates import (
    DAY_COUNTS,
    act_act_isda,
    day_count_fractions,
    calendar_months_between,
    year_fraction,
)
from counterweight.functions.numerics import find_root
from counterweight.functions.sql import (
    bind,
    exprs,
    first_failed_check,
    is_finite,
    is_finite_positive,
    literal,
)
from counterweight.operators.calendars import (
    FIXING_CALENDAR,
    Calendar,
    with_index_periods,
)
from counterweight.operators.relational import (
    computed_once,
    broadcast_or_salted_join,
    spread,
)
from counterweight.sources.scratch import stage_lookup_table

_YIELD_RANGE = (-0.99, 10.0)
_PERIOD_EXPRS = (
    "start_date",
    "end_date",
    "datediff(end_date, regular_start)",
    "coupon_months",
)


def validate_bonds(bonds: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each bond's first validation failure, or null for valid bonds."""
    reason = first_failed_check(
        {
            "unknown kind": "kind IN ('zero', 'fixed', 'floating')",
            "invalid face": is_finite_positive("face"),
            "invalid redemption": is_finite_positive("redemption"),
            "invalid dates": "issue_date < maturity",
            "unknown calendar": "has_calendar",
            "invalid coupon_months": "kind = 'zero' OR coupon_months BETWEEN 1 AND 12",
            "unknown day count": f"kind = 'zero' OR day_count IN {DAY_COUNTS}",
            "invalid coupon": f"kind != 'fixed' OR {is_finite('coupon')}",
            "invalid spread": f"kind != 'floating' OR {is_finite('spread')}",
        }
    )
    calendars = stage_lookup_table(
        holidays.selectExpr("calendar_name", "true AS has_calendar").distinct()
    )
    return bonds.join(calendars, "calendar_name", "left").selectExpr(
        *bonds.columns, f"{reason} AS reason"
    )


def explode_bond_periods(bonds: DataFrame) -> DataFrame:
    """Explode valid bonds into coupon periods, generated backward from maturity, plus period 0 for the redemption.

    A short first period (stub) starts on the issue date, after its ``regular_start``. Dates are not adjusted for
    business days.
    """

    def schedule_date(periods_left: str) -> str:
        date_expr = f"add_months(maturity, -({periods_left}) * coupon_months)"
        return f"IF(kind = 'floating' AND maturity = last_day(maturity), last_day({date_expr}), {date_expr})"

    whole_periods = f"int({calendar_months_between('issue_date', 'maturity')} div IF(kind = 'zero', NULL, coupon_months))"
    return (
        spread(bonds, "bond_id")
        .selectExpr("*", f"{whole_periods} AS whole_periods")
        .selectExpr(
            "*",
            f"coalesce(whole_periods + int({schedule_date('whole_periods')} > issue_date), 0) AS n_periods",
        )
        .selectExpr("*", "explode(sequence(0, n_periods)) AS period_no")
        .selectExpr(
            *bonds.columns,
            "period_no",
            f"IF(period_no = 0, NULL, {schedule_date('n_periods - period_no + 1')}) AS regular_start",
            f"IF(period_no = 0, maturity, {schedule_date('n_periods - period_no')}) AS end_date",
        )
        .transform(computed_once, "regular_start", "end_date")
        .selectExpr("*", "greatest(regular_start, issue_date) AS start_date")
    )


def year_fractions(periods: DataFrame) -> DataFrame:
    """Compute each coupon period's year fraction under every day count convention, and under the bond's own."""
    fractions = (
        f"{fraction} AS {name}"
        for name, fraction in day_count_fractions(*_PERIOD_EXPRS).items()
    )
    own_fraction = f"{year_fraction('day_count', *_PERIOD_EXPRS)} AS own_fraction"
    return periods.filter("period_no > 0").selectExpr(
        "bond_id", "period_no", *fractions, own_fraction
    )


def filter_recent_periods(periods: DataFrame, as_of: date) -> DataFrame:
    """Drop coupon periods that are too old to be a bond's most recently paid coupon."""
    return periods.filter(
        f"period_no = 0 OR add_months(end_date, coupon_months + 2) > {literal(as_of)}"
    )


def bond_cashflows(
    periods: DataFrame,
    calendar: Calendar,
    curves: DataFrame,
    rates: DataFrame,
    as_of: date,
) -> DataFrame:
    """Add ``flow_kind``, ``pay_date``, ``rate`` and ``amount`` to the output of ``explode_bond_periods``.

    Floating coupons use the index rate from ``build_daily_rate_lookup`` for fixings up to ``as_of``, and the
    forecast curve after that. If the required fixing or curve is missing, the rate and amount are null.
    """
    with_pay_dates = calendar.roll(
        periods,
        "calendar_name",
        "end_date",
        zero_paid="following",
        coupon_paid="modified",
    )
    reset_date = "CASE WHEN kind = 'floating' AND period_no > 0 THEN IF(in_arrears, end_date, start_date) END"
    with_fixing_dates = with_index_periods(
        calendar.roll(
            with_pay_dates, literal(FIXING_CALENDAR), reset_date, fixing_date="earlier"
        ),
        calendar,
    )
    log_growth = (
        f"{log_factor('curve', 'value_time')} - {log_factor('curve', 'end_time')}"
    )
    forward_rate = f"expm1({log_growth}) * 360 / datediff(index_end, value_date)"
    coupon_rate = f"CASE WHEN period_no > 0 THEN IF(kind = 'fixed', coupon, coalesce(rate, {forward_rate}) + spread) END"
    curve_name_expr = (
        f"IF(fixing_date > {literal(as_of)}, forecast_curve, NULL) AS curve_name"
    )
    cashflows = with_fixing_dates.join(rates, "fixing_date", "left").selectExpr(
        "*", curve_name_expr
    )
    return (
        broadcast_or_salted_join(cashflows, curves, ["curve_name"], "bond_id", "left")
        .selectExpr(
            "*",
            f"{act_act_isda('origin', 'value_date')} AS value_time",
            f"{act_act_isda('origin', 'index_end')} AS end_time",
            f"{year_fraction('day_count', *_PERIOD_EXPRS)} AS fraction",
        )
        .selectExpr("*", f"{coupon_rate} AS coupon_rate")
        .selectExpr(
            *periods.columns,
            "IF(period_no = 0, 'redemption', 'coupon') AS flow_kind",
            "IF(kind = 'zero', zero_paid, coupon_paid) AS pay_date",
            "coupon_rate AS rate",
            "IF(period_no = 0, face * redemption / 100, face * coupon_rate * fraction) AS amount",
        )
    )


def with_settlement(bonds: DataFrame, calendar: Calendar, as_of: date) -> DataFrame:
    """Add the ``settlement`` date for a trade on ``as_of``, applying the lag of ``calendar`` on each bond's calendar."""
    return calendar.roll(bonds, "calendar_name", literal(as_of), settlement="later")


def outstanding_bonds(cashflows: DataFrame, as_of: date) -> DataFrame:
    """Return one row per bond that pays after settlement, with its future ``flows``, coupon rates and accrued interest."""
    coupon_struct = "struct(period_no, rate, start_date, end_date, regular_start)"
    bonds = cashflows.groupBy(
        "bond_id",
        "settlement",
        "face",
        "day_count",
        "coupon_months",
        "discount_curve",
        "market_price",
    ).agg(
        *exprs(
            f"sort_array(collect_list(struct(pay_date, amount)) FILTER (WHERE pay_date > {literal(as_of)})) AS flows",
            f"min({coupon_struct}) FILTER (WHERE period_no > 0 AND pay_date > settlement) AS running",
            f"max({coupon_struct}) FILTER (WHERE period_no > 0 AND pay_date <= settlement) AS last_paid",
            "max(pay_date) AS final_payment",
        )
    )
    accrual_fraction = year_fraction(
        "day_count",
        "running.start_date",
        "least(settlement, running.end_date)",
        "datediff(running.end_date, running.regular_start)",
        "coupon_months",
    )
    return bonds.filter("final_payment > settlement").selectExpr(
        "bond_id",
        "settlement",
        "face",
        "discount_curve",
        "market_price",
        "flows",
        "last_paid.rate AS previous_rate",
        "running.rate AS next_rate",
        f"IF(running.start_date < settlement, 100 * running.rate * {accrual_fraction}, 0D) AS accrued",
    )


def bond_prices(outstanding: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``npv`` at the curve's origin, and ``dirty_price`` and ``clean_price`` per 100 of face value at settlement."""

    def discount_factor(date_expr: str) -> str:
        return bind(
            "years", act_act_isda("origin", date_expr), factor("curve", "years")
        )

    def present_value_after(date_expr: str) -> str:
        return f"aggregate(discounted, 0D, (total, flow) -> total + IF(flow.pay_date > {date_expr}, flow.value, 0D))"

    discounted_flows = f"""transform(
        flows, f -> named_struct('pay_date', f.pay_date, 'value', f.amount * {discount_factor("f.pay_date")}))"""
    curves = curves.withColumnRenamed("curve_name", "discount_curve")
    return (
        broadcast_or_salted_join(
            outstanding, curves, ["discount_curve"], "bond_id", "left"
        )
        .selectExpr("*", f"IF(curve IS NULL, NULL, {discounted_flows}) AS discounted")
        .selectExpr(
            *outstanding.columns,
            f"{present_value_after('origin')} AS npv",
            f"{present_value_after('settlement')} / {discount_factor('settlement')} * 100 / face AS dirty_price",
        )
        .selectExpr("*", "dirty_price - accrued AS clean_price")
    )


def bond_yields(priced_bonds: DataFrame) -> DataFrame:
    """Add the annual Act/360 ``bond_yield`` implied by ``dirty_price``, and the clean price at that yield (``price_back``)."""

    def dirty_price_at(rate: str) -> str:
        present_value = "aggregate(due, 0D, (total, flow) -> total + flow.amount * exp(-flow.years * log_growth))"
        return bind("log_growth", f"log1p({rate})", present_value)

    remaining_flows = """transform(
        filter(flows, f -> f.pay_date > settlement),
        f -> named_struct('years', datediff(f.pay_date, settlement) / 360D, 'amount', f.amount * 100 / face))"""
    yield_expr = find_root(
        lambda rate: f"{dirty_price_at(rate)} - dirty_price",
        *_YIELD_RANGE,
        guess="0.02D",
    )
    return (
        priced_bonds.selectExpr("*", f"{remaining_flows} AS due")
        .selectExpr("*", f"{yield_expr} AS bond_yield")
        .selectExpr(
            *priced_bonds.columns,
            "bond_yield",
            f"{dirty_price_at('bond_yield')} - accrued AS price_back",
        )
    )
