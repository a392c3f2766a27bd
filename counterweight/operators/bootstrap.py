"""Bootstrap flat-forward discount curves from deposit, swap and bond quotes, per curve name and date."""

from datetime import date

from pyspark.sql import DataFrame

from counterweight.functions.curves import DiscountFactorFn, bootstrap, factor
from counterweight.functions.dates import (
    act_act_isda,
    add_tenor,
    calendar_months_between,
    tenor_count,
    thirty_e_360,
)
from counterweight.functions.parsing import parse_tenor
from counterweight.functions.sql import exprs, first_failed_check, is_finite, literal
from counterweight.operators.calendars import EURO_CALENDAR, Calendar
from counterweight.operators.relational import computed_once, get_latest_per_key, spread
from counterweight.sources.scratch import stage_lookup_table

SETTLEMENT_LAG = 3
CURVE_KEYS = ("curve_name", "as_of")

_RATE_RANGE = (-1.0, 1.0)


def closing_rate_quotes(quotes: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the latest quote per instrument and day, preferring finite values, with ``origin`` and any rejection ``reason``.

    ``calendar`` must have a lag of ``SETTLEMENT_LAG``, which is the offset from a curve's ``as_of`` to its origin.
    """
    instrument_keys = (*CURVE_KEYS, "kind", "tenor", "maturity")
    flagged_quotes = quotes.selectExpr(
        "* EXCEPT (issue_date)", f"{is_finite('quote_value')} AS has_value"
    )
    closing_quotes = get_latest_per_key(
        flagged_quotes, instrument_keys, ["has_value", "received_at", "quote_id"]
    )
    with_origin = calendar.roll(
        closing_quotes, literal(EURO_CALENDAR), "as_of", origin="later"
    )
    with_term = with_origin.selectExpr("*", f"{parse_tenor('tenor')} AS term")
    reason = first_failed_check(
        {
            "no finite value": "has_value",
            "unknown kind": "kind IN ('deposit', 'swap', 'bond')",
            "invalid tenor": "kind = 'bond' OR term IS NOT NULL AND (kind = 'deposit' OR endswith(term, 'Y'))",
            "invalid coupon": f"kind != 'bond' OR {is_finite('coupon')}",
            "matured": "kind != 'bond' OR maturity > origin",
        }
    )
    with_deposit_end = calendar.roll(
        with_term,
        literal(EURO_CALENDAR),
        add_tenor("origin", "term"),
        deposit_end="modified",
    )
    return computed_once(
        with_deposit_end.selectExpr("*", f"{reason} AS reason"), "reason"
    )


def find_invalid_rate_quotes(quotes: DataFrame, closing_quotes: DataFrame) -> DataFrame:
    """Return quotes without a finite value, and closing quotes that fail instrument validation."""
    columns = (
        "quote_id",
        *CURVE_KEYS,
        "kind",
        "tenor",
        "maturity",
        "coupon",
        "quote_value",
    )
    non_finite = quotes.filter(f"NOT {is_finite('quote_value')}").selectExpr(
        *columns, "'no finite value' AS reason"
    )
    invalid_instruments = closing_quotes.filter("has_value AND reason IS NOT NULL")
    return non_finite.distinct().union(invalid_instruments.select(*columns, "reason"))


def with_quote_cashflows(closing_quotes: DataFrame) -> DataFrame:
    """Return each valid quote with its date-ordered cash ``flows``, whose NPV must be zero on the fitted curve."""

    def cashflow(pay_date: str, amount: str) -> str:
        return f"named_struct('pay_date', {pay_date}, 'amount', {amount})"

    def coupon_date(periods_left: str) -> str:
        return f"add_months(maturity, -6 * ({periods_left}))"

    interest = "quote_value * datediff(deposit_end, origin) / IF(day_count <=> 'act_365f', 365, 360)"
    deposit_flows = f"""IF(deposit_end = origin, array({cashflow("origin", "0D")}),
        array({cashflow("origin", "-1D")}, {cashflow("deposit_end", f"1 + {interest}")}))"""

    year_start = "add_months(origin, 12 * (k - 1))"
    year_end = "add_months(origin, 12 * k)"
    fixed_coupon = cashflow(
        year_end,
        f"quote_value * {thirty_e_360(year_start, year_end)} + int(k = n_coupons)",
    )
    swap_flows = f"concat(array({cashflow('origin', '-1D')}), transform(sequence(1, n_coupons), k -> {fixed_coupon}))"

    prev_coupon_date = coupon_date("n_coupons")
    next_coupon_date = coupon_date("n_coupons - 1")
    accrued = f"coupon / 2 * datediff(origin, {prev_coupon_date}) / datediff({next_coupon_date}, {prev_coupon_date})"
    purchase_flow = cashflow("origin", f"-(quote_value / 100 + {accrued})")
    bond_coupon = cashflow(
        coupon_date("n_coupons - k"), "coupon / 2 + int(k = n_coupons)"
    )
    bond_flows = f"concat(array({purchase_flow}), transform(sequence(1, n_coupons), k -> {bond_coupon}))"

    half_years = f"int({calendar_months_between('origin', 'maturity')} div 6)"
    n_coupons = f"IF(kind = 'bond', {half_years} + int({coupon_date(half_years)} > origin), {tenor_count('term')})"
    return (
        closing_quotes.filter("reason IS NULL")
        .selectExpr("*", f"{n_coupons} AS n_coupons")
        .selectExpr(
            "quote_id",
            *CURVE_KEYS,
            "origin",
            f"CASE kind WHEN 'deposit' THEN {deposit_flows} WHEN 'swap' THEN {swap_flows} ELSE {bond_flows} END AS flows",
        )
    )


def bootstrap_discount_curves(quotes: DataFrame) -> DataFrame:
    """Bootstrap ``with_quote_cashflows`` output into one row per curve, with pillar-ordered ``quotes`` and the fitted ``curve``.

    Curve time is measured in Act/Act years from the origin. Quotes with the same pillar date are deduplicated,
    keeping the latest, so a curve has at most one pillar per day.
    """
    with_pillar_date = quotes.selectExpr(
        "*", "element_at(flows, -1).pay_date AS pillar_date"
    )
    pillars = get_latest_per_key(
        with_pillar_date, [*CURVE_KEYS, "pillar_date"], ["quote_id"]
    )
    flow_struct = f"named_struct('time', {act_act_isda('origin', 'f.pay_date')}, 'amount', f.amount)"
    quote_struct = f"""named_struct(
        'pillar_date', pillar_date, 'quote_id', quote_id, 'pillar', {act_act_isda("origin", "pillar_date")},
        'guess', 0.02D, 'flows', transform(flows, f -> {flow_struct}))"""

    def present_value(_: str, flows: str, discount_factor: DiscountFactorFn) -> str:
        return f"aggregate({flows}, 0D, (total, flow) -> total + flow.amount * {discount_factor('flow.time')})"

    return (
        spread(pillars, *CURVE_KEYS)
        .groupBy(*CURVE_KEYS, "origin")
        .agg(*exprs(f"sort_array(collect_list({quote_struct})) AS quotes"))
        .selectExpr("*", f"{bootstrap('quotes', present_value, *_RATE_RANGE)} AS curve")
    )


def explode_curve_pillars(curves: DataFrame) -> DataFrame:
    """Explode bootstrapped curves into one row per pillar. ``solved`` is false from the first quote that fails to fit onward."""
    return curves.selectExpr("*", "posexplode(quotes) AS (position, quote)").selectExpr(
        *CURVE_KEYS,
        "quote.pillar_date AS pillar_date",
        "quote.quote_id AS quote_id",
        "origin",
        "position < size(curve) AS solved",
        "get(curve, position).rate AS forward_rate",
        f"IF(position < size(curve), {factor('curve', 'quote.pillar')}, NULL) AS discount_factor",
    )


def build_curves_as_of(quotes: DataFrame, calendar: Calendar, as_of: date) -> DataFrame:
    """Build a lookup table of ``curve_name``, ``origin`` and ``curve`` for every curve fitted from the ``as_of`` quotes."""
    closing_quotes = closing_rate_quotes(
        quotes.filter(f"as_of = {literal(as_of)}"), calendar
    )
    fitted_curves = computed_once(
        bootstrap_discount_curves(with_quote_cashflows(closing_quotes)),
        "curve",
        where="size(curve) > 0",
    )
    return stage_lookup_table(fitted_curves.select("curve_name", "origin", "curve"))
